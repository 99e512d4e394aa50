"""Process streams of numbered cycles, such as directory scans, that need not align with micro-batch boundaries.

A cycle is only known to be complete once the next one begins, so the latest cycle stays open: it is processed
immediately, its log is provisional, and it is reprocessed whenever more of its rows arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.frames import union_all
from shelfmark.sinks.tables import Output
from shelfmark.streaming.batches import create_empty_df, start_table_sink


class CycleLog:
    """Per-cycle results and the state after the last closed cycle. The schema's first column is the cycle number.

    A cycle's state is committed only once its log is written, so an interrupted step is simply rerun.
    """

    def __init__(self, output: Output, name: str, schema: str):
        self._no_rows = create_empty_df(output.spark, schema)
        self._number = F.col(self._no_rows.columns[0])
        self._closed = output.table(f"{name}/closed")
        self._open = output.table(f"{name}/open")
        self._states = output.table(f"{name}/state")

    def last_closed(self) -> int | None:
        """Return the number of the last closed cycle. Closed cycles are never reprocessed."""
        return self._closed.last_version()

    def pending(self, cycle_numbers: Sequence[int]) -> list[int]:
        """Return the given cycle numbers that are not yet closed, in ascending order."""
        last_closed_no = self.last_closed()
        return sorted(
            cycle_no
            for cycle_no in cycle_numbers
            if last_closed_no is None or cycle_no > last_closed_no
        )

    def state(self) -> DataFrame | None:
        """Return the state after the last closed cycle, or ``None`` if no cycle is closed."""
        last_closed_no = self.last_closed()
        return None if last_closed_no is None else self._states.version(last_closed_no)

    def next_number(self) -> int:
        """Return a cycle number not used by any earlier cycle, including interrupted ones."""
        return (self._states.last_version() or 0) + 1

    def closed_rows(self) -> DataFrame:
        """Return the log rows of the closed cycles."""
        return (
            self._closed.history().drop("version")
            if self._closed.exists()
            else self._no_rows
        )

    def open_rows(self) -> DataFrame:
        """Return the provisional log rows of the open cycle."""
        log_df = self._open.latest() if self._open.exists() else self._no_rows
        last_closed_no = self.last_closed()
        return (
            log_df
            if last_closed_no is None
            else log_df.where(self._number > last_closed_no)
        )

    def rows(self) -> DataFrame:
        """Return the log rows of all cycles, closed and open."""
        return self.closed_rows().union(self.open_rows())

    def close(self, cycle_no: int, log_df: DataFrame, state: DataFrame) -> None:
        """Close all cycles through ``cycle_no``, committing their log rows and the resulting state."""
        self._states.write(state, cycle_no)
        self._closed.write(
            log_df.where(self._number <= cycle_no).select(self._no_rows.columns),
            cycle_no,
        )

    def keep_open(self, cycle_no: int, log_df: DataFrame) -> None:
        """Replace the provisional log with the rows for ``cycle_no``."""
        self._open.write(
            log_df.where(self._number == cycle_no).select(self._no_rows.columns)
        )


def process_cycles(
    stream: DataFrame,
    cycle_col: str,
    output: Output,
    name: str,
    cycle_handler: Callable[[DataFrame, list[int]], None],
    interval: str | None = None,
) -> StreamingQuery:
    """For each micro-batch, call ``cycle_handler`` with all rows and numbers of the open cycle and any newer cycles.

    Late-arriving rows for closed cycles are quarantined instead of processed.
    """
    buffer_table = output.table(name)
    cycle_no = F.col(cycle_col)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = batch_df
        if (
            buffer_table.exists()
            and (
                open_cycle_no := buffer_table.history().agg(F.max(cycle_no)).first()[0]
            )
            is not None
        ):
            late_df = batch_df.where(cycle_no < open_cycle_no).withColumn(
                "reason", F.lit("already_closed")
            )
            output.quarantine(name).write(late_df, batch_id)
            pending_df = union_all(
                [batch_df, buffer_table.history().drop("version")]
            ).where(cycle_no >= open_cycle_no)
        cycle_numbers = pending_df.agg(F.sort_array(F.collect_set(cycle_no))).first()[0]
        if cycle_numbers:
            cycle_handler(pending_df, cycle_numbers)
        buffer_table.write(batch_df.where(cycle_no.isin(cycle_numbers[-1:])), batch_id)

    return start_table_sink(stream, output, name, interval, write_batch)
