"""Apply each micro-batch of a stream to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from finsheet.functions.sql import literal
from finsheet.plans.registry import LAST_LOG_ID
from finsheet.plans.uploads import LAST_BATCH_ID, INTERNAL_ID_BASE
from finsheet.plans.workspace import Workspace
from finsheet.session import no_rows
from finsheet.sources.files import Folder
from finsheet.sources.inputs import SCHEMAS, stream_input
from finsheet.sources.landing import LANDING_FILE_SCHEMA, FILE_VERSION_KEY
from finsheet.sources.warehouse import Snapshot, Transaction

# Spark skips files older than maxFileAge relative to the newest file, and moved or restored files keep their mtime.
UNLIMITED_FILE_AGE = "1000000d"

# For each table the warehouse appends to: its ID column and the key of its high-water mark.
_INTERNAL_ID_COUNTERS = {
    "batch_registry": ("batch_id", LAST_BATCH_ID),
    "load_log": ("log_id", LAST_LOG_ID),
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, read all available files and stop; with ``poll_every='5 minutes'``, keep running."""

    files_per_trigger: int | None = None
    poll_every: str | None = None


DEFAULT_PACE = Pace()


@dataclass(frozen=True)
class Stream:
    """A named streaming query that writes to a warehouse and stores its checkpoint alongside the output tables.

    Spark's file source processes each path once and is unaware of commits. Mutable sources (the landing folder and
    warehouse tables) are therefore polled into an inbox of numbered increments, which is the streaming source.
    """

    work: Workspace
    name: str
    pace: Pace
    _polls: list[Callable[[], None]] = field(default_factory=list, init=False)

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream, including rows generated by the warehouse itself."""
        if table == "landing_files" and self.work.landing_folder:
            return self._polled(table, LANDING_FILE_SCHEMA, self._poll_landing_folder)
        input_df = stream_input(
            self.work.spark, self.work.source_dir, table, **self._options()
        )
        if table not in _INTERNAL_ID_COUNTERS:
            return input_df
        return input_df.unionByName(
            self._polled(table, SCHEMAS[table], self._poll_own_rows)
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        mode: str = "append",
    ) -> Snapshot:
        """Call ``process_batch`` in one transaction per micro-batch and return the resulting warehouse snapshot.

        The micro-batch ID is committed with the tables, so a micro-batch replayed after a restart is skipped.
        """
        warehouse = self.work.warehouse
        mark_key = f"stream:{self.name}"

        def process_batch_once(batch_df: DataFrame, micro_batch_id: int) -> None:
            with warehouse.transaction() as tx:
                if micro_batch_id > tx.marks.get(mark_key, -1):
                    process_batch(tx, batch_df)
                    tx.marks[mark_key] = micro_batch_id
                else:
                    # Force evaluation: stateful operators commit their state only if the batch is computed.
                    batch_df.write.format("noop").mode("overwrite").save()

        self._poll()
        trigger = (
            {"processingTime": self.pace.poll_every}
            if self.pace.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch_once)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{warehouse.path}/streams/{self.name}"
        ).start()
        try:
            while self.pace.poll_every and not query.awaitTermination(
                self._seconds_between_polls()
            ):
                self._poll()
            query.awaitTermination()
        finally:
            query.stop()
        with warehouse.transaction() as tx:
            if mark_key not in tx.marks:
                # No input has arrived yet, so process an empty batch to create the output tables.
                process_batch(tx, no_rows(self.work.spark, stream_df.schema))
                tx.marks[mark_key] = -1
        return warehouse.snapshot()

    def _options(self) -> dict:
        rate_limit = (
            {"maxFilesPerTrigger": self.pace.files_per_trigger}
            if self.pace.files_per_trigger
            else {}
        )
        return {"maxFileAge": UNLIMITED_FILE_AGE, **rate_limit}

    def _seconds_between_polls(self) -> float:
        interval = self.work.spark.sql(
            f"SELECT INTERVAL {literal(self.pace.poll_every)}"
        ).first()[0]
        return max(interval.total_seconds(), 1)

    def _poll(self) -> None:
        for poll in self._polls:
            poll()

    def _polled(
        self, table: str, schema: str, poll: Callable[[Folder, str], None]
    ) -> DataFrame:
        inbox = Folder(
            self.work.spark, f"{self.work.warehouse.path}/inboxes/{self.name}"
        )
        self._polls.append(partial(poll, inbox, table))
        return (
            self.work.spark.readStream.schema(schema)
            .options(**self._options())
            .parquet(f"{inbox.path}/{table}/*")
        )

    def _poll_own_rows(self, inbox: Folder, table: str) -> None:
        """Publish new warehouse-generated rows to the inbox as an increment named after its highest ID."""
        snapshot, (id_column, mark_key) = (
            self.work.warehouse.snapshot(),
            _INTERNAL_ID_COUNTERS[table],
        )
        last_published_id = max(
            map(int, inbox.children(table)), default=INTERNAL_ID_BASE
        )
        latest_id = snapshot.marks.get(mark_key, INTERNAL_ID_BASE)
        if latest_id > last_published_id:
            new_rows = snapshot.read(table).filter(
                f"{id_column} > {last_published_id} AND {id_column} <= {latest_id}"
            )
            inbox.publish_rows(f"{table}/{latest_id}", new_rows)

    def _poll_landing_folder(self, inbox: Folder, table: str) -> None:
        """Publish file versions that are not yet in the inbox, compared by path, modification time and size."""
        spark = self.work.spark
        increments = inbox.children(table)
        with self.work.warehouse.transaction() as tx:
            file_versions = self.work.landing_folder.sightings(spark, tx.stage)
            if increments:
                published_versions = spark.read.schema(LANDING_FILE_SCHEMA).parquet(
                    f"{inbox.path}/{table}/*"
                )
                file_versions = file_versions.join(
                    published_versions, [*FILE_VERSION_KEY, "listed_size"], "left_anti"
                )
            if not file_versions.isEmpty():
                inbox.publish_rows(
                    f"{table}/{len(increments)}", file_versions.hint("rebalance")
                )
