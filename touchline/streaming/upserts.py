"""Streaming sink that upserts into a keyed Parquet table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.skew import get_latest_per_key
from touchline.runtime import fixed_shuffle_partitions
from touchline.sources.files import is_write_complete, list_dir, remove_temp_dir
from touchline.sources.tables import empty_table

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class UpsertTable:
    """A merge-on-read table holding the latest row per key.

    Each micro-batch writes only its changed rows to a directory named after the batch ID, and reads
    select each key's row from the latest batch. A batch replayed after a restart overwrites its own
    directory, so no rows are lost or duplicated. Every `snapshot_every` batches, a full snapshot is
    written instead, and reads start from it. Older directories written by this run are then
    deleted. Those from earlier runs are retained and listed by `superseded`.

    `still_valid` filters out stale rows on read and when building snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        snapshot_every: int = 32,
        still_valid: Transform = _identity,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema
        self.snapshot_every = snapshot_every
        self.still_valid = still_valid
        self._written: set[str] = set()

    def follow(
        self,
        stream: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        transform_batch: Transform = _identity,
    ) -> None:
        """Upsert a stream into the table, resuming from `checkpoint`.

        `transform_batch` converts each micro-batch into rows to upsert, if needed.
        Returns once all available input is processed, or polls until stopped if `interval` is set.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.outputMode("update").foreachBatch(
            lambda rows, batch_id: self.upsert(transform_batch(rows), batch_id)
        )
        writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        with fixed_shuffle_partitions(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        rows = changes.withColumn("batch", F.lit(batch_id).cast("bigint"))
        is_snapshot = (batch_id + 1) % self.snapshot_every == 0
        batch_dir = (
            f"{self.path}/{batch_id:012d}-{'snapshot' if is_snapshot else 'changes'}"
        )
        if is_snapshot and is_write_complete(self.spark, batch_dir):
            # The snapshot's inputs may have been deleted. The batch must still run to commit state.
            rows.write.format("noop").mode("append").save()
            return
        if is_snapshot:
            previous_versions = self._versions(
                [name for name in self._folders() if name < f"{batch_id:012d}"]
            )
            rows = get_latest_per_key(
                rows.unionByName(previous_versions), self.keys, ["batch"]
            )
        rows.write.mode("overwrite").parquet(batch_dir)
        while is_snapshot and self._written:
            remove_temp_dir(self.spark, self._written.pop())
        self._written.add(batch_dir)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return get_latest_per_key(
            self._versions(self._folders()), self.keys, ["batch"]
        ).drop("batch")

    def superseded(self) -> list[str]:
        """List the directories that precede the latest snapshot and are no longer read."""
        dir_names = self._folders()
        return [
            f"{self.path}/{name}"
            for name in dir_names[: _find_latest_snapshot_index(dir_names)]
        ]

    def _folders(self) -> list[str]:
        dir_names = sorted(
            name for name in list_dir(self.spark, self.path) if name[:1].isdigit()
        )
        if dir_names and not is_write_complete(
            self.spark, f"{self.path}/{dir_names[-1]}"
        ):
            dir_names.pop()
        return dir_names

    def _versions(self, dir_names: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not dir_names:
            return empty_table(self.spark, schema)
        paths = [
            f"{self.path}/{name}"
            for name in dir_names[_find_latest_snapshot_index(dir_names) :]
        ]
        return self.still_valid(self.spark.read.schema(schema).parquet(*paths))


def _find_latest_snapshot_index(dir_names: list[str]) -> int:
    return max(
        (i for i, name in enumerate(dir_names) if name.endswith("snapshot")), default=0
    )
