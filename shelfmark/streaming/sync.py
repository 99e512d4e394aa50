"""Continuously sync changes between the platform and a local directory tree, in either direction."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.catalog import Catalog, Scope
from shelfmark.frames import last_per_key, union_all
from shelfmark.functions.names import DownloadLayout
from shelfmark.model import ADDRESS_KEY
from shelfmark.operators import sync, trees
from shelfmark.operators.uploads import ValidityPeriod, attach_contents
from shelfmark.sinks.tables import Output
from shelfmark.sources.change_feed import remote_state
from shelfmark.sources.folders import create_folder, list_folder, with_contents
from shelfmark.streaming.batches import create_empty_df, start_periodic_job
from shelfmark.streaming.cycles import CycleLog, process_cycles
from shelfmark.workspace import stage

POLL_INTERVAL = "10 seconds"

_ADDRESS_SCHEMA = ", ".join(f"{name} string" for name in ADDRESS_KEY)


class ContinuousUpload:
    """Uploads files from successive scans whose content is missing or different in the catalog.

    Each step writes its files before advancing the state and the log. Writes are idempotent, so an interrupted step
    neither loses nor duplicates an upload. The remote state is the initial snapshot with the upload log applied.
    """

    def __init__(self, catalog: Catalog, output: Output, today: dt.date | None = None):
        self.catalog = catalog
        self.output = output
        self.log = CycleLog(
            output,
            "uploads",
            f"scan_no int, {_ADDRESS_SCHEMA}, file_path string, token string",
        )
        self._today = today
        remote_tokens = catalog.remote_state().select(*ADDRESS_KEY, "token")
        self._initial_remote = output.table("initial_remote_state").write(
            remote_tokens, 0
        )

    def local_state(self) -> DataFrame:
        """Return (file_path, mtime, token) for the local files as of the last closed scan."""
        return self.log.state() or create_empty_df(
            self.catalog.spark, trees.STATE_SCHEMA
        )

    def sync_scans(
        self,
        scans: DataFrame,
        scan_numbers: Sequence[int],
        loader: trees.Loader | None = None,
        last_is_open: bool = False,
    ) -> None:
        """Upload the out-of-sync files in each of the given scans, skipping closed scans.

        ``loader`` adds file contents to a DataFrame of paths; by default they come from ``scans``.
        """
        if not (scan_numbers := self.log.pending(scan_numbers)):
            return
        files = trees.filter_standard_files(
            scans.where(F.col("scan_no").isin(scan_numbers))
        )
        states = stage(
            trees.track_tokens(files, scan_numbers, self.local_state(), loader).drop(
                "rehashed"
            )
        )
        remote_tokens = last_per_key(
            union_all([self._initial_remote, self.log.closed_rows()]),
            ADDRESS_KEY,
            "scan_no",
        )
        candidates = stage(sync.get_upload_candidates_by_scan(states, remote_tokens))
        uploads = candidates.where("is_upload")

        # Use the latest upload per address. If later rows of a scan supersede a provisional upload and leave the
        # address with no upload, restore it to that scan's final candidate.
        affected_addresses = (
            union_all([uploads, self.log.open_rows()]).select(ADDRESS_KEY).distinct()
        )
        final_candidates = last_per_key(
            candidates,
            ADDRESS_KEY,
            F.when(F.col("is_upload"), F.col("scan_no")),
            -F.col("scan_no"),
        )
        to_upload = stage(
            final_candidates.join(affected_addresses, ADDRESS_KEY, "left_semi")
        )
        loader = loader or partial(
            attach_contents, files=scans, key=trees.SCANNED_FILE_KEY
        )
        failures = self.catalog.store.put_files(
            to_upload, loader, ValidityPeriod(self._today or dt.date.today())
        )
        if failure := failures.first():
            raise OSError(f"{failure.file_path} could not be uploaded: {failure.error}")

        if closed_numbers := scan_numbers[:-1] if last_is_open else scan_numbers:
            self.log.close(
                closed_numbers[-1], uploads, trees.get_scan(states, closed_numbers[-1])
            )
        if last_is_open:
            self.log.keep_open(scan_numbers[-1], uploads)

    def follow_scans(
        self, scans: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of (scan_no, file_path, mtime, file_bytes) ordered by ``scan_no``."""
        scanned_files = scans.select("scan_no", "file_path", "mtime", "file_bytes")
        cycle_handler = partial(self.sync_scans, last_is_open=True)
        return process_cycles(
            scanned_files, "scan_no", self.output, "open_scan", cycle_handler, interval
        )

    def sync_folder(self, folder: str, scope: Scope | None = None) -> None:
        """Scan and sync a folder once. Only in-scope files that are new, modified or due for upload are opened."""
        files = trees.filter_standard_files(list_folder(self.catalog.spark, folder))
        files = (scope(files) if scope else files).drop(*ADDRESS_KEY)
        if trees.has_changed(files, self.local_state()):
            scan_no = self.log.next_number()
            loader = partial(with_contents, folder=folder)
            self.sync_scans(
                files.withColumn("scan_no", F.lit(scan_no)), [scan_no], loader
            )

    def watch_folder(
        self, folder: str, interval: str = POLL_INTERVAL, scope: Scope | None = None
    ) -> StreamingQuery:
        """Run ``sync_folder`` periodically. Polling is needed because a file stream source never rereads a path."""
        return start_periodic_job(
            partial(self.sync_folder, folder, scope),
            self.output,
            "continuous_upload",
            interval,
        )


class SnapshotDownload:
    """Downloads files to a folder by applying change feed snapshots in order.

    The state tracks the local content tokens per address. It is initialized from ``local_state`` and updated with the
    token of each written file. A missing or failed file leaves the state unchanged, so the next snapshot retries it.
    """

    def __init__(
        self, catalog: Catalog, local_state: DataFrame, folder: str, output: Output
    ):
        self.catalog = catalog
        self.folder = folder
        self.output = output
        result_schema = "target_path string, outcome string, token string, error string"
        self.log = CycleLog(
            output, "downloads", f"feed_no int, {_ADDRESS_SCHEMA}, {result_schema}"
        )
        self._initial_local = output.table("initial_local_state").write(
            local_state.select(*ADDRESS_KEY, "token"), 0
        )

    def follow(
        self, snapshots: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of snapshot pages ordered by ``feed_no``."""
        return process_cycles(
            snapshots,
            "feed_no",
            self.output,
            "open_snapshot",
            self._carry_out,
            interval,
        )

    def _carry_out(self, pages: DataFrame, feed_numbers: list[int]) -> None:
        remote_files = sync.with_revisions(
            *self.catalog.tables("distribution_files", "file_revisions")
        )
        for feed_no in self.log.pending(feed_numbers):
            local_state = self.log.state() or self._initial_local
            is_current_snapshot = F.col("feed_no") == feed_no
            out_of_sync = stage(
                sync.find_out_of_sync(
                    local_state, remote_state(pages.where(is_current_snapshot))
                )
            )
            # Skip addresses already processed for earlier pages of this snapshot.
            processed_df = (
                self.log.open_rows()
                .where(is_current_snapshot)
                .join(out_of_sync, ADDRESS_KEY, "left_semi")
            )
            available_files = remote_files.where(
                F.col("feed_no").isNull() | (F.col("feed_no") <= feed_no)
            )
            downloads = sync.fetch_main_files(
                out_of_sync.join(processed_df, ADDRESS_KEY, "left_anti"),
                available_files,
                self.folder,
            )
            report = union_all(
                [processed_df, downloads.withColumn("feed_no", F.lit(feed_no))]
            )
            if feed_no == feed_numbers[-1]:
                self.log.keep_open(feed_no, report)
            else:
                new_tokens = report.where("outcome = 'written'").select(
                    *ADDRESS_KEY, "token"
                )
                self.log.close(
                    feed_no,
                    report,
                    local_state.join(new_tokens, ADDRESS_KEY, "left_anti").union(
                        new_tokens
                    ),
                )


class ContinuousDownload:
    """Polls the change feed to keep a folder in sync with the current distributions, optionally limited to a scope.

    The folder is the source of truth, so failed or interrupted downloads are detected and retried on the next poll.
    The stored state is only used to avoid rehashing unmodified files.
    """

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        output: Output,
        scope: Scope | None = None,
        flatten: bool = False,
    ):
        self.catalog = catalog
        self.folder = folder
        self.output = output
        self.reports = output.table("download_reports")
        self._local_states = output.table("downloaded_tree_state")
        self._scope = scope or catalog.scope()
        self._layout = DownloadLayout.FLAT if flatten else DownloadLayout.NESTED
        create_folder(catalog.spark, folder)

    def sync(self) -> DataFrame:
        """Download out-of-sync files once and return the report. Non-empty reports are also saved."""
        local_state = trees.filter_standard_files(self._refreshed_state())
        remote_files = self.catalog.table("distribution_files")
        out_of_sync = sync.find_out_of_sync(
            local_state, self._scope(self.catalog.remote_state())
        )
        report = sync.fetch_main_files(
            out_of_sync, sync.get_main_files(remote_files), self.folder, self._layout
        )
        return report if report.isEmpty() else self.reports.write(report)

    def watch(self, interval: str = POLL_INTERVAL) -> StreamingQuery:
        """Run ``sync`` periodically."""
        return start_periodic_job(
            self.sync, self.output, "continuous_download", interval
        )

    def _refreshed_state(self) -> DataFrame:
        spark = self.catalog.spark
        state_table = self._local_states
        files = trees.filter_standard_files(list_folder(spark, self.folder))
        previous_state = (
            state_table.latest()
            if state_table.exists()
            else create_empty_df(spark, trees.STATE_SCHEMA)
        )
        if not trees.has_changed(files, previous_state):
            return previous_state
        hash_in_chunks = partial(with_contents, folder=self.folder, cell_bytes=0)
        return state_table.write(
            trees.refresh_state(files, previous_state, hash_in_chunks)
        )
