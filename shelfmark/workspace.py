"""Helpers for storing intermediate results that survive executor loss and for running job steps concurrently.

All intermediate results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_step_cleanup: ContextVar[ExitStack | None] = ContextVar("step_cleanup", default=None)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and fully qualified path, resolved with the session's configuration."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a Hadoop glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not _is_single_node(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="shelfmark-")
    folder = folder.rstrip("/")
    if not checkpoint_dir or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def shares_local_disk(spark: SparkSession) -> bool:
    """Return whether all executors share ``file:`` paths: true on a single node or if the shared folder is a mount."""
    return (
        _is_single_node(spark)
        or resolve_hadoop_path(spark, get_shared_folder(spark))[1].toUri().getScheme()
        == "file"
    )


def _is_single_node(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/shelfmark/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage and avoid recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so the planner has accurate size statistics.

    Use this where a size estimate would lead to the wrong join strategy: a small filtered result can be broadcast to
    avoid shuffling the large side, and a large listing is not broadcast by mistake. The staging folder is created here
    and deleted when the application exits, or earlier if inside a ``self_contained_step``.
    """
    spark = df.sparkSession
    folder = make_unique_path(spark, "stage")
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    if cleanup := _step_cleanup.get():
        cleanup.callback(filesystem.delete, path, True)
    else:
        filesystem.deleteOnExit(path)
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def self_contained_step() -> Iterator[None]:
    """Delete the tables staged in this block on exit, so long-running jobs do not accumulate them.

    The block must write out all its results before it exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_step_cleanup.reset, _step_cleanup.set(cleanup))
        yield


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
