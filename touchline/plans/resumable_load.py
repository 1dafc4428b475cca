"""Match ingestion that can be interrupted at any point and safely resumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.domain import LEAGUE_SEASON
from touchline.operators import results
from touchline.operators.skew import (
    get_latest_per_key,
    filter_newer_fetches,
    get_season_snapshot,
)
from touchline.runtime import materialize, scratch_folder
from touchline.sources.season_table import SeasonTable
from touchline.sources.tables import read_table_or_empty, write_partitioned, write_table


class ResumableLoader:
    """Load league-seasons in batches, recording completed ones in a ledger alongside the table.

    League-seasons are hashed into `waves` batches. Each batch fully overwrites its league-seasons
    before it is recorded in the ledger. An interruption between the two steps replays the batch,
    which is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, waves: int = 16):
        self.spark = spark
        self.folder = folder
        self.waves = waves
        self.table = SeasonTable(spark, folder, "match_stats")

    def run(
        self, result_rows: DataFrame, lines: DataFrame, stop_after: int | None = None
    ) -> int:
        """Load every league-season whose latest results snapshot is not in the ledger.

        `stop_after` limits the number of batches in this run. Returns the number of batches loaded.
        """
        pending = materialize(
            get_season_snapshot(filter_newer_fetches(result_rows, self.ledger()))
        )
        batch_id_col = F.pmod(F.xxhash64(*LEAGUE_SEASON), F.lit(self.waves))
        batch_ids = pending.agg(F.sort_array(F.collect_set(batch_id_col))).first()[0][
            :stop_after
        ]
        if not batch_ids:
            return 0
        rows_to_load = pending.filter(batch_id_col.isin(batch_ids))
        validated = results.check_matches(rows_to_load, lines).withColumn(
            "wave", batch_id_col
        )
        with scratch_folder(self.spark) as staging_dir:
            staged = write_partitioned(
                validated, staging_dir, "pending_matches", "wave"
            )
            for batch_id in batch_ids:
                self._load(staged.filter(F.col("wave") == batch_id))
        return len(batch_ids)

    def _load(self, batch: DataFrame) -> None:
        self.table.replace(materialize(results.number_matches(batch)), seasons=batch)
        entries = batch.groupBy(*LEAGUE_SEASON, "fetch_id").agg(
            F.count("*").alias("listed")
        )
        write_table(entries, self.folder, "load_ledger", "append")

    def ledger(self) -> DataFrame:
        """Return the latest loaded fetch and its source row count (`listed`) per league-season."""
        entries = read_table_or_empty(self.spark, self.folder, "load_ledger")
        return get_latest_per_key(entries, LEAGUE_SEASON, ["fetch_id"])

    def audit(self) -> DataFrame:
        """Reconcile the ledger with the table: `loaded` and `rejected` counts, max ID and goals."""
        table_stats = (
            self.table.read()
            .groupBy(*LEAGUE_SEASON)
            .agg(
                F.count("*").alias("loaded"),
                F.max("id").alias("last_id"),
                (F.sum("home_score") + F.sum("away_score")).alias("goals"),
            )
        )
        rejected_count = (F.col("listed") - F.col("loaded")).alias("rejected")
        return (
            self.ledger()
            .join(table_stats, LEAGUE_SEASON, "left")
            .fillna(0, ["loaded", "last_id", "goals"])
            .select(
                *LEAGUE_SEASON,
                "fetch_id",
                "listed",
                "loaded",
                rejected_count,
                "last_id",
                "goals"
            )
        )
