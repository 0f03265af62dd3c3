"""Deterministic train/test split and fold assignment, based on a hash of the row key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundstats.functions.draws import uniform
from roundstats.schema import SEED, get_row_key

TEST_FRACTION = 0.3
NUM_FOLDS = 5
ALL_FOLDS = range(1, NUM_FOLDS + 1)


def assign_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` ('train' or 'test') and `fold` (1-based for training rows, null for test rows).

    This needs no shuffle, and a row's assignment is stable when other rows are added or removed.
    """
    key = get_row_key(df)
    is_test = uniform(key, "split", seed) < test_fraction
    fold = F.floor(uniform(key, "fold", seed) * num_folds).cast("int") + 1
    return df.withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "fold": F.when(~is_test, fold),
        }
    )


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")
