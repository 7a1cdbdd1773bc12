"""Replay recorded rows into a stream incrementally, simulating their original arrival.

Processing a recording as a single backlog hides time-dependent effects: late data, restarts and
model updates. Replaying it in separate deliveries shows how a live stream would have behaved.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import date_literal, utc_day
from tillwatch.sources import storage
from tillwatch.sources.tables import BatchTable
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming.runner import await_termination, get_last_batch_id

# Small row groups let multiple tasks parse a single delivered file in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class Deliveries:
    """Rows partitioned by label in one pass, then moved into `inbox` one partition at a time.

    On file systems without atomic directory renames, a running stream may see a partial delivery.
    `replay` avoids this by starting the stream only after each delivery completes.
    """

    def __init__(self, rows: DataFrame, label: Column):
        self._spark = rows.sparkSession
        scratch_dir = new_scratch_path(self._spark, "deliveries")
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        writer = rows.withColumn("delivery", label).write.partitionBy("delivery")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self._waiting)
        storage.make_dirs(self._spark, self.inbox)

    @classmethod
    def by_day(cls, messages: DataFrame) -> "Deliveries":
        """Create one delivery per UTC day of `received_at`, labelled with its ISO date."""
        return cls(messages, utc_day(col("received_at")))

    def deliver(self, label: str) -> None:
        """Move the partition for `label` into the inbox, if it exists."""
        partition = f"delivery={label}"
        if storage.exists(self._spark, f"{self._waiting}/{partition}"):
            storage.move(
                self._spark, f"{self._waiting}/{partition}", f"{self.inbox}/{partition}"
            )

    def __iter__(self) -> Iterator[str]:
        """Deliver the remaining partitions in label order, yielding each label after its move."""
        for partition_dir in storage.glob(self._spark, f"{self._waiting}/delivery=*"):
            label = partition_dir.rpartition("=")[2]
            self.deliver(label)
            yield label


@dataclass
class FaultInjectingTable(BatchTable):
    """A table for recovery testing that fails once, immediately after its first write."""

    has_crashed: bool = False

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the batch, then raise the injected failure if it has not been raised yet."""
        super().append(rows, batch_id)
        if not self.has_crashed:
            self.has_crashed = True
            raise RuntimeError(f"Planned crash after writing batch {batch_id}.")

    def recovering(self, start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
        """Run a query to completion, restarting it once after this table's injected failure."""
        already_crashed = self.has_crashed
        try:
            return await_termination(start_query())
        except StreamingQueryException:
            if already_crashed or not self.has_crashed:
                raise
        return await_termination(start_query())


def replay(
    deliveries: Deliveries, start_query: Callable[[], StreamingQuery]
) -> dict[date, int]:
    """Run a query to completion after each daily delivery, and return each day's last batch id."""
    last_batch_ids = {
        date.fromisoformat(day): get_last_batch_id(await_termination(start_query()))
        for day in deliveries
    }
    if not last_batch_ids:
        # Run once even without deliveries so that the stream's outputs are created.
        await_termination(start_query())
    return last_batch_ids


def feed_round_robin(*feeds: tuple[Deliveries, StreamingQuery]) -> None:
    """Process one delivery per running query in round-robin order until none remain."""
    queue = deque((iter(deliveries), query) for deliveries, query in feeds)
    while queue:
        remaining, query = queue.popleft()
        if next(remaining, None) is not None:
            query.processAllAvailable()
            queue.append((remaining, query))


def delivery_day(last_batch_ids: Mapping[date, int]) -> Column:
    """Map each row's `batch_id` to the date of the delivery during which that batch ran."""
    batch_id = col("batch_id")
    day_exprs = (
        when(batch_id <= last_id, date_literal(day))
        for day, last_id in last_batch_ids.items()
    )
    return coalesce(*day_exprs, lit(None).cast("date"))
