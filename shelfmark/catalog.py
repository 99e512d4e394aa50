"""User-facing API for browsing, reading, downloading and uploading datasets by name."""

import datetime as dt
import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.frames import flatten_columns, repartition_small_scan, union_all
from shelfmark.functions.checksums import extract_header_token
from shelfmark.functions.dates import LATEST
from shelfmark.functions.filters import Filters, filter_and_select
from shelfmark.functions.names import DownloadLayout, validate_tabular_format
from shelfmark.model import (
    ADDRESS_KEY,
    DATASET,
    MEMBER_KEY,
    OperatorResult,
    content_columns,
)
from shelfmark.operators import (
    downloads,
    inference,
    lineage,
    reading,
    schemas,
    search,
    uploads,
)
from shelfmark.operators.products import filter_by_products
from shelfmark.operators.registry import attributes
from shelfmark.operators.requested_reads import (
    ReadRequestResults,
    Measure,
    answer_reads,
)
from shelfmark.operators.uploads import ValidityPeriod
from shelfmark.sinks.tables import Output
from shelfmark.sources import change_feed
from shelfmark.sources.calls import read_attribute_sheet, select_calls
from shelfmark.sources.distributions import ReadOptions, parse_files
from shelfmark.sources.folders import snapshot_folder, with_contents
from shelfmark.sources.tables import LISTING_SORT_KEYS, stream_table
from shelfmark.store import TableStore
from shelfmark.workspace import stage

DEFAULT_CATALOG = "common"

# 'dataset' or 'catalog/dataset', a list of these, or None for all datasets. Product names use the same format.
Datasets = str | Sequence[str] | None

# Filters a DataFrame of addresses to the rows covered by a sync.
Scope = Callable[[DataFrame], DataFrame]


class Catalog:
    """Provides access to the tables under a root directory. Unqualified names resolve to ``default_catalog``.

    Uploaded, published and loaded data is visible to all subsequent reads. Writes go under the root unless
    ``write_to`` is set, in which case that directory overlays the root and the root is not modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        default_catalog: str = DEFAULT_CATALOG,
        write_to: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_catalog = default_catalog
        self.store = TableStore(spark, root, write_to)

    def table(self, name: str, datasets: Datasets = None) -> DataFrame:
        """Return the current state of a table, optionally filtered to the given datasets."""
        if (table := self.store.find(name)) is None:
            raise FileNotFoundError(f"The catalog {self.root} has no table {name}.")
        return (
            table
            if datasets is None
            else table.where(self._is_named("dataset_id", datasets))
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, unfiltered."""
        return [self.table(name) for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly added files."""
        return stream_table(self.spark, self.root, name, files_per_batch)

    def calls(self, entity: str, *verbs: str) -> DataFrame:
        """Return the deduplicated user requests for one entity type."""
        return select_calls(self.table("catalog_requests"), *verbs, entity=entity)

    def contents(self, *file_formats: str) -> DataFrame:
        """Return (file_id, member key, file_bytes) for all served files in the formats, unverified, for parsing."""
        files = self.table("distribution_files").where(
            F.col("file_format").isin(*file_formats)
        )
        return repartition_small_scan(
            files.select("file_id", *MEMBER_KEY, "file_bytes"), "file_id"
        )

    def listing(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        limit: int | None = None,
        **equality_filters: object,
    ) -> DataFrame:
        """Return a table for display, filtered by column value, sorted in listing order and with structs flattened.

        Entries in ``columns`` that are not in the table are ignored.
        """
        df = filter_and_select(
            self.table(name),
            filters=[
                (column, "=", value) for column, value in equality_filters.items()
            ],
        )
        df = flatten_columns(df.orderBy(LISTING_SORT_KEYS.get(name, df.columns)))
        if columns is not None:
            df = filter_and_select(
                df, [column for column in columns if column in df.columns]
            )
        return df if limit is None else df.limit(limit)

    def search_products(
        self, contains: search.SearchTerms = None, **options
    ) -> DataFrame:
        """Search the default catalog's products. Options are passed to ``search.search_products``."""
        return search.search_products(
            self._in_default_catalog("products"), contains, **options
        )

    def search_datasets(
        self, contains: search.SearchTerms = None, products: Datasets = None, **options
    ) -> DataFrame:
        """Search the default catalog's datasets, optionally filtered by product. See ``search.search_datasets``."""
        selected_products = None if products is None else self._products(products)
        return search.search_datasets(
            self._in_default_catalog("datasets"),
            contains,
            products=selected_products,
            **options,
        )

    def lineage(self, datasets: Datasets = None) -> DataFrame:
        """Return the direct upstream and downstream lineage of datasets, with restricted datasets masked."""
        links = lineage.extract_dataset_links(self.table("lineage_requests")).rows
        direct_lineage = lineage.get_direct_lineage(links, self.table("datasets"))
        return (
            direct_lineage
            if datasets is None
            else direct_lineage.where(self._is_named("dataset_id", datasets))
        )

    def schema(self, dataset: str) -> StructType:
        """Return the Spark schema declared by a dataset's attributes."""
        return schemas.build_spark_schema(self.table("dataset_attributes", dataset))

    def sole_format(self, dataset: str) -> str:
        """Return a dataset's only distribution format. Raise ``ValueError`` unless there is exactly one."""
        resolved = downloads.resolve_formats(
            self._named_datasets(dataset), self.formats()
        ).first()
        if resolved.file_format is None:
            raise ValueError(
                f"Name a format for {dataset}; it is distributed as {resolved.available_formats}."
            )
        return resolved.file_format

    def formats(self) -> DataFrame:
        """Return the addresses (member and format) from the change feed and from uploads, without deduplicating."""
        feed_formats = change_feed.extract_member_formats(self.table("change_pages"))
        uploaded = self.store.uploaded_files()
        return union_all(
            df.select(ADDRESS_KEY) for df in (feed_formats, uploaded) if df is not None
        )

    def remote_state(self) -> DataFrame:
        """Return each distribution's current size and checksum token. Uploads take precedence over the change feed."""
        feed_state = change_feed.remote_state(self.table("change_pages"))
        if (uploaded := self.store.uploaded_files()) is None:
            return feed_state
        uploaded = uploaded.select(
            *ADDRESS_KEY,
            "size_bytes",
            extract_header_token(F.col("digest")).alias("token"),
        )
        return union_all(
            [feed_state.join(uploaded, ADDRESS_KEY, "left_anti"), uploaded]
        )

    def scope(
        self,
        datasets: Datasets = None,
        products: Datasets = None,
        file_format: str | None = None,
    ) -> Scope:
        """Build an address filter for ``datasets`` plus the datasets in ``products``. Defaults to all datasets."""

        def filter_addresses(addresses: DataFrame) -> DataFrame:
            if file_format is not None:
                addresses = addresses.where(F.col("file_format") == file_format)
            matches_dataset = self._is_named("dataset_id", datasets or [])
            if products is None:
                return (
                    addresses if datasets is None else addresses.where(matches_dataset)
                )
            product_addresses = filter_by_products(
                addresses.where(~matches_dataset), self._products(products)
            )
            return union_all([addresses.where(matches_dataset), product_addresses])

        return filter_addresses

    def members(
        self, datasets: Datasets = None, expression: str = LATEST
    ) -> OperatorResult:
        """Return the members matching ``expression``, and the datasets with no subscription or no matching member."""
        metadata = self.table("datasets", datasets)
        if datasets is not None:
            metadata = self._named_datasets(datasets).join(metadata, DATASET, "left")
        return reading.select_subscribed_members(
            metadata, self.table("series_members", datasets), expression
        )

    def read(
        self,
        datasets: Datasets = None,
        expression: str = LATEST,
        columns: Sequence[str] | None = None,
        filters: Filters | None = None,
    ) -> OperatorResult:
        """Return the rows of the selected members, along with the rejected datasets."""
        selected_members, rejected_datasets = self.members(datasets, expression)
        rows = reading.read_member_rows(
            self.table("series_rows", datasets),
            selected_members,
            expression,
            columns,
            filters,
        )
        return OperatorResult(rows, rejected_datasets)

    def files(
        self,
        datasets: Datasets = None,
        expression: str = LATEST,
        file_format: str | None = None,
        file_names: Sequence[str] | None = None,
    ) -> OperatorResult:
        """Return file metadata for the selected members, and a rejection reason for each dataset that yields no files.

        ``file_format`` is a format name, '*' for all formats, or ``None`` to use each dataset's only format.
        """
        members, rejected_datasets = self.members(datasets, expression)
        distribution_files = self.table("distribution_files", datasets)
        selected_files, unmatched_datasets = reading.select_member_files(
            distribution_files, members, file_format, file_names
        )
        return OperatorResult(
            selected_files, rejected_datasets.union(unmatched_datasets)
        )

    def read_files(
        self,
        datasets: Datasets = None,
        expression: str = LATEST,
        file_format: str | None = "parquet",
        schema: StructType | str | None = None,
        columns: Sequence[str] | None = None,
        filters: Filters | None = None,
        file_names: Sequence[str] | None = None,
        infer_schema: bool = False,
        delimiter: str | None = ",",
    ) -> reading.FileReadResult:
        """Verify and parse the files selected by ``files``. A single failed file aborts the read of its dataset.

        ``schema`` is optional for a single dataset: the declared schema is used, or one is inferred from the files if
        ``infer_schema`` is set. Samples are always CSV. ``delimiter=None`` enables fallbacks for other delimiters,
        Latin-1 and stray quotes. If a data column collides with a provenance column such as member_id, the provenance
        column is prefixed (source_member_id).
        """
        if expression == reading.SAMPLE_MEMBER:
            file_format = "csv"
        selected_files, rejected_datasets = self.files(
            datasets, expression, file_format, file_names
        )
        if file_format is None:
            file_format, *other_formats = [
                row[0]
                for row in selected_files.select("file_format").distinct().take(2)
            ] or ["csv"]
            if other_formats:
                raise ValueError("The datasets come in different formats; name one.")
        validate_tabular_format(file_format)
        if schema is None and not infer_schema:
            schema = schemas.build_spark_schema(
                self.table("dataset_attributes", datasets)
            )
        files = self.table("distribution_files", datasets)
        verified_files, failed_files = reading.verify_selected_files(
            selected_files, files, self.table("datasets", datasets)
        )
        contents = reading.with_file_contents(
            verified_files, files, file_format
        ).select("file_id", *MEMBER_KEY, "file_bytes")
        if schema is None:
            schema = inference.infer_schema(contents, file_format, delimiter)
        if not schema:
            # Nothing was readable, so there are no columns to select or filter on. The returned reports give the cause.
            columns = filters = None
        rows, parse_errors = parse_files(
            contents, file_format, ReadOptions(schema, columns, filters, delimiter)
        )
        return reading.FileReadResult(
            rows, rejected_datasets, failed_files, parse_errors
        )

    def answer_reads(
        self,
        requests: DataFrame,
        read_options: ReadOptions,
        measures: Mapping[str, Measure] | None = None,
    ) -> ReadRequestResults:
        """Process a table of read requests (request_id, dataset, dt_str, dataset_format) for any tabular format."""
        datasets, members, files = self.tables(
            "datasets", "series_members", "distribution_files"
        )
        return answer_reads(
            requests,
            datasets,
            self.formats(),
            members,
            files,
            read_options,
            measures or {},
        )

    def answer_read(
        self,
        dataset: str,
        expression: str = LATEST,
        file_format: str | None = None,
        read_options: ReadOptions | None = None,
    ) -> ReadRequestResults:
        """Run ``answer_reads`` for a single request, using the dataset's declared schema by default."""
        schema = "request_id bigint, catalog_id string, dataset_id string, dt_str string, dataset_format string"
        request = self.spark.createDataFrame(
            [(0, *self._keys(dataset)[0], expression, file_format)], schema
        )
        return self.answer_reads(
            request, read_options or ReadOptions(self.schema(dataset))
        )

    def read_bytes(
        self,
        dataset: str,
        member_id: str,
        file_format: str = "parquet",
        file_names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the ``file_name`` and raw stored content of each file in one distribution."""
        conditions = [("member_id", "=", member_id), ("file_format", "=", file_format)]
        if file_names is not None:
            conditions.append(("file_name", "in", file_names))
        files = self.table("distribution_files", dataset)
        return filter_and_select(
            files, ["file_name", *content_columns(files)], conditions
        )

    def download(
        self,
        folder: str,
        datasets: Datasets = None,
        expression: str = LATEST,
        file_format: str | None = None,
        layout: DownloadLayout = DownloadLayout.FLAT,
        overwrite: bool = False,
        file_names: Sequence[str] | None = None,
    ) -> OperatorResult:
        """Verify the files selected by ``files`` and copy them to ``folder``.

        Returns a per-file report and the rejected datasets.
        """
        selected_files, rejected_datasets = self.files(
            datasets, expression, file_format, file_names
        )
        files, metadata = (
            self.table(name, datasets) for name in ("distribution_files", "datasets")
        )
        return OperatorResult(
            downloads.download(
                selected_files, files, metadata, folder, layout, overwrite
            ),
            rejected_datasets,
        )

    def upload(
        self,
        folder: str,
        validity: ValidityPeriod | None = None,
        by_folder: bool = False,
    ) -> DataFrame:
        """Upload a directory tree with files of any size and return a per-file report.

        Each destination is derived from the file name (dataset__catalog__member.extension), or from the file path
        (catalog/dataset/folder/...) if ``by_folder`` is set.
        """
        files = snapshot_folder(self.spark, folder)
        plan = (
            uploads.plan_folder_uploads if by_folder else uploads.plan_named_uploads
        )(files, self.table("datasets"))
        return self.carry_out_uploads(plan, files, validity)

    def upload_file(
        self,
        path: str,
        dataset: str,
        member_id: str = LATEST,
        validity: ValidityPeriod | None = None,
    ) -> DataFrame:
        """Upload a file of any size as a dataset member (today's by default). The extension determines the format."""
        folder, name = posixpath.split(path)
        file_df = stage(
            with_contents(
                self.spark.createDataFrame([(name,)], "file_path string"), folder or "."
            )
        )
        return self._upload_member(
            file_df, dataset, member_id, name.rpartition(".")[2].lower(), validity
        )

    def upload_bytes(
        self,
        content: bytes,
        dataset: str,
        member_id: str = LATEST,
        file_format: str = "parquet",
        validity: ValidityPeriod | None = None,
    ) -> DataFrame:
        """Upload an in-memory file as a dataset member (today's by default) and return the upload report."""
        file_df = self.spark.createDataFrame(
            [(file_format, content)], "file_path string, file_bytes binary"
        )
        return self._upload_member(file_df, dataset, member_id, file_format, validity)

    def carry_out_uploads(
        self, plan: DataFrame, files: DataFrame, validity: ValidityPeriod | None = None
    ) -> DataFrame:
        """Write the files marked 'uploaded' in the plan. Return the plan with unsuccessful writes marked 'failed'."""
        load_contents = partial(uploads.attach_contents, files=files)
        failed_files = self.store.put_files(
            plan.where("outcome = 'uploaded'"),
            load_contents,
            validity or ValidityPeriod(dt.date.today()),
        )
        outcome = F.when(F.col("error").isNull(), F.col("outcome")).otherwise("failed")
        return plan.join(failed_files, "file_path", "left").withColumn(
            "outcome", outcome
        )

    def publish(
        self,
        df: DataFrame,
        dataset: str,
        member_id: str = LATEST,
        validity: ValidityPeriod | None = None,
    ) -> None:
        """Write a DataFrame as the table rows of one dataset member (today's by default), overwriting only that one."""
        key_columns = dict(zip(DATASET, map(F.lit, self._keys(dataset)[0])))
        self.store.publish(
            df.withColumns(key_columns),
            validity or ValidityPeriod(dt.date.today()),
            member_id,
        )

    def load_attribute_sheets(self, path: str, dataset: str | None = None) -> DataFrame:
        """Upsert attributes from exported or edited CSV sheets, quarantine invalid rows and return a per-row report.

        Pass ``dataset`` if the sheets have no catalog_id and dataset_id columns.
        """
        dataset_key = (
            self._keys(dataset)[0] if dataset else (self.default_catalog, None)
        )
        requests = read_attribute_sheet(self.spark, path, *dataset_key)
        upserted = attributes.upsert_attributes(
            requests, *self.tables("dataset_attributes", "datasets")
        )
        Output(self.spark, self.store.folder).save_result(
            "dataset_attributes", upserted.result
        )
        return upserted.report.withColumnRenamed("request_id", "row_no")

    def _upload_member(
        self,
        file_df: DataFrame,
        dataset: str,
        member_id: str,
        file_format: str,
        validity: ValidityPeriod | None,
    ) -> DataFrame:
        validity = validity or ValidityPeriod(dt.date.today())
        address = dict(
            zip(
                ADDRESS_KEY,
                map(F.lit, [*self._keys(dataset)[0], member_id, file_format]),
            )
        )
        plan = uploads.plan_member_uploads(
            file_df.withColumns(address),
            self.table("datasets", dataset),
            validity.today,
        )
        return self.carry_out_uploads(plan, file_df, validity)

    def _keys(self, names: str | Sequence[str]) -> list[tuple[str, str]]:
        parts = (
            name.rpartition("/")
            for name in ([names] if isinstance(names, str) else names)
        )
        return sorted(
            {
                (catalog_id or self.default_catalog, identifier)
                for catalog_id, _, identifier in parts
            }
        )

    def _is_named(self, column: str, names: str | Sequence[str]) -> Column:
        ids_by_catalog: dict[str, list[str]] = {}
        for catalog_id, identifier in self._keys(names):
            ids_by_catalog.setdefault(catalog_id, []).append(identifier)
        predicate = F.lit(False)
        for catalog_id, identifiers in ids_by_catalog.items():
            predicate |= (F.col("catalog_id") == catalog_id) & F.col(column).isin(
                identifiers
            )
        return predicate

    def _named_datasets(self, datasets: str | Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame(
            self._keys(datasets), "catalog_id string, dataset_id string"
        )

    def _products(self, products: str | Sequence[str]) -> DataFrame:
        return self.table("products").where(self._is_named("product_id", products))

    def _in_default_catalog(self, name: str) -> DataFrame:
        return self.table(name).where(F.col("catalog_id") == self.default_catalog)
