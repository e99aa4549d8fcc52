"""Deduplicate records by keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def latest_first_window(
    key_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    """Build a window partitioned by ``key_cols``, with ``order_cols`` descending and nulls last."""
    return Window.partitionBy(*key_cols).orderBy(*map(F.desc_nulls_last, order_cols))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_cols`` descending.

    Spark applies the rank limit in each task before the shuffle, so even a heavily skewed key
    shuffles at most one row per task.
    """
    row_num = F.row_number().over(latest_first_window(key_cols, order_cols))
    return df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")
