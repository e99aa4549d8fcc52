"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns

# ASCII whitespace, the word delimiter throughout this package.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split a text into words, in order. A null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines column expressions into array function lambdas, so it would otherwise recompute
    the value for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``columns`` without name collisions."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**columns))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows`. ``results`` replace them or are appended."""
    original_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in original_names}
    return rows.select(
        *(columns | dict(zip(results, alias_columns(**results)))).values()
    )


def sample_ids(rows: DataFrame, id_column: str, max_ids: int, seed: int) -> DataFrame:
    """Sample up to ``max_ids`` distinct ids by hash, so the result is independent of partitioning.

    Ids are filtered before the shuffle, so only a small multiple of ``max_ids`` is ever sorted.
    """
    ids = rows.select(id_column).dropna()
    n_ids = ids.agg(F.approx_count_distinct(id_column)).head()[0]
    sample_key = hash_uniform(seed, F.col(id_column))
    fraction = (2 * max_ids + 100) / max(n_ids, 1)
    return (
        ids.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, id_column)
        .limit(max_ids)
    )


def hash_uniform(seed: int, *key: Column) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``seed`` and ``key``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(1 << 53)


def with_exclusive_prefix_sum(
    rows: DataFrame, value: Column, order: Sequence[str], by: str | None = None
) -> DataFrame:
    """Add ``total_before``: the sum of ``value`` over the preceding rows with the same ``by``.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned and
    summed in parallel, and only one subtotal per partition and group is accumulated sequentially.
    """
    group_key = [by] if by else []
    partitioned = rows.repartitionByRange(*group_key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result before two branches depend on it. The
    # struct makes the join on the group key null-safe.
    partitioned = stage_as_parquet(partitioned, "ranges").withColumn(
        "_group", F.struct(*group_key or [F.lit(0)])
    )

    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy("_group", "_range").orderBy(*order).rowsBetween(*frame)
    )
    offset = F.sum(F.sum(value)).over(preceding_ranges)
    local_sum = F.sum(value).over(preceding_rows)
    offsets = partitioned.groupBy("_group", "_range").agg(offset.alias("_offset"))
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumn("total_before", F.zeroifnull("_offset") + F.zeroifnull(local_sum))
        .drop("_group", "_range", "_offset")
    )
