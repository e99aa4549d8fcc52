"""Skew-resistant joins and groupings.

Each operation first detects hot keys in a separate job, then salts only those keys. The input to
be salted is therefore read twice, so callers should stage it if it is expensive to compute.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet, task_count

TILE_KEY = ("low_block", "high_block")

# Keys with more rows than this are eligible for salting.
ROWS_PER_SALT = 64

# Maximum number of hot keys per task. Any key beyond it has less than a quarter of a task's rows.
HOT_KEYS_PER_TASK = 4


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with one small row per key, salting hot keys by ``spread_by``.

    ``counts`` optionally provides a precomputed row ``count`` per key.
    """
    salted_df, replicated_df = _salt_join_inputs(
        df, lookup_df, join_keys, spread_by, counts
    )
    return salted_df.join(replicated_df, [*join_keys, "_share"], how).drop("_share")


def fan_out_join(
    members: DataFrame, series: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Join each member to the ``series`` for its key, which may be many rows or one large row.

    The output is much larger than the input, so Spark's built-in skew handling misses hot keys.
    The members of a hot key are salted, and its series is replicated once per salt value.
    """
    # Repartition both sides so the work is balanced whichever side Spark chooses to stream.
    salted_df, replicated_df = (
        side.repartition(task_count(members.sparkSession), join_key, "_share")
        for side in _salt_join_inputs(members, series, [join_key], spread_by)
    )
    return replicated_df.join(salted_df, [join_key, "_share"]).drop("_share")


def with_blocks(
    df: DataFrame, group_keys: Sequence[str], spread_by: str, block_rows: int
) -> DataFrame:
    """Hash each group into blocks of about ``block_rows`` rows, adding a ``block`` column."""
    return _assign_blocks(df, group_keys, spread_by, block_rows, min_rows=1).drop(
        "_n_blocks"
    )


def with_tiles(
    df: DataFrame, group_keys: Sequence[str], spread_by: str, block_rows: int
) -> DataFrame:
    """Replicate rows into tiles so each pair in a group belongs to exactly one ``TILE_KEY``.

    A tile is a pair of blocks. It covers the row pairs across the two blocks, or those within the
    ``block`` if both are the same. A small group is a single tile, and no tile exceeds two blocks
    regardless of group size. Single-row groups are dropped.
    """
    blocks = _assign_blocks(df, group_keys, spread_by, block_rows, min_rows=2)
    return replicate_to_tiles(blocks, F.col("_n_blocks")).drop("_n_blocks")


def replicate_to_tiles(df: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles pairing its ``block`` with each of the first ``n_blocks``."""
    tile_cols = (F.least("block", "_partner"), F.greatest("block", "_partner"))
    paired_df = df.withColumn("_partner", _explode_range(n_blocks))
    return paired_df.withColumns(dict(zip(TILE_KEY, tile_cols))).drop("_partner")


def _assign_blocks(
    df: DataFrame,
    group_keys: Sequence[str],
    spread_by: str,
    block_rows: int,
    min_rows: int,
) -> DataFrame:
    counts = stage_as_parquet(
        df.groupBy(*group_keys).count().filter(F.col("count") >= min_rows),
        "group-sizes",
    )
    block_counts = counts.select(
        *group_keys, F.ceil(F.col("count") / block_rows).alias("_n_blocks")
    )
    # The literal makes this hash independent of the join salt, which hashes the same column.
    block = F.pmod(F.xxhash64(spread_by, F.lit("block")), "_n_blocks")
    return salted_lookup_join(
        df, block_counts, group_keys, spread_by, counts=counts
    ).withColumn("block", block)


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_share`` to ``df``, and replicate ``lookup_df`` once per salt value."""
    n_salts = _salt_count(
        df.groupBy(*join_keys).count() if counts is None else counts, join_keys
    )
    salted_df = df.withColumn("_share", F.pmod(F.xxhash64(spread_by), n_salts))
    return salted_df, lookup_df.withColumn("_share", _explode_range(n_salts))


def _salt_count(counts: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the salt count for a row's key. Hot keys are inlined in the plan as sets of hashes."""
    n_tasks = task_count(counts.sparkSession)
    hot_keys = counts.filter(F.col("count") > ROWS_PER_SALT).select(
        F.xxhash64(*join_keys), "count"
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot_keys.orderBy(F.desc("count")).take(
        HOT_KEYS_PER_TASK * n_tasks
    ):
        hashes_by_salt_count[
            min(1 << (count // ROWS_PER_SALT).bit_length(), n_tasks)
        ].append(f"{key_hash}L")
    n_salts = F.lit(1)
    for salt_count, hashes in hashes_by_salt_count.items():
        is_hot = F.expr(f"xxhash64({', '.join(join_keys)}) IN ({', '.join(hashes)})")
        n_salts = F.when(is_hot, salt_count).otherwise(n_salts)
    return n_salts.cast("long")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
