"""Train/test split strategies. Each labels rows `train` or `test` in the `split` column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.domain import TEST_SEASON, TRAIN_SEASONS

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class SeasonSplit:
    """The training seasons and the held-out test season."""

    train_seasons: Sequence[str] = TRAIN_SEASONS
    test_season: str = TEST_SEASON

    def __post_init__(self):
        if self.test_season in self.train_seasons:
            raise ValueError(
                f"the test season {self.test_season} is also a training season"
            )


def season_holdout(df: DataFrame, seasons: SeasonSplit = SeasonSplit()) -> DataFrame:
    """Split by season, dropping seasons that are in neither set."""
    season = F.col("season")
    filtered_df = df.filter(season.isin(*seasons.train_seasons, seasons.test_season))
    return filtered_df.withColumn(
        "split", F.when(season == seasons.test_season, TEST).otherwise(TRAIN)
    )


def walk_forward(df: DataFrame, test_seasons: Sequence[str]) -> DataFrame:
    """Build one fold per `test_season`, with all earlier seasons as its training set."""
    season = F.col("season")
    test_season = F.col("test_season")
    folds_df = df.withColumn("test_season", F.explode(F.lit(list(test_seasons))))
    split = F.when(season == test_season, TEST).otherwise(TRAIN)
    return folds_df.filter(season <= test_season).withColumn("split", split)


def random_holdout(
    df: DataFrame, keys: Sequence[str], test_fraction: float = 0.3, seed: int = 40
) -> DataFrame:
    """Split randomly by a hash of `keys`, so the result is stable across partitioning and retries."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2**53
    return df.withColumn(
        "split", F.when(uniform_hash < test_fraction, TEST).otherwise(TRAIN)
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to the `split` column."""
    return df.filter(F.col("split") == TRAIN), df.filter(F.col("split") == TEST)
