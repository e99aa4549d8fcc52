"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, so each of its documents has ``target / source_size``
expected copies. The cumulative sum of these values within a source, shifted by one random offset,
assigns each document an interval. A document is sampled once per integer in its interval, so its
copy count is always the floor or ceiling of the expected value. Sorting by size spreads the sample
evenly across short and long documents: a source misses its target by no more than the size of its
longest document.

Only ids and sizes are sorted, and no source has to fit into one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_finite
from tickerloom.llm.frames import (
    pack_rows,
    hash_uniform,
    unpack_rows,
    with_exclusive_prefix_sum,
    split_words,
)
from tickerloom.operators.skew import salted_lookup_join

# Decimal sums are exact, so the result doesn't depend on range partition boundaries.
DECIMAL_TYPE = "decimal(18, 10)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    ranked = with_exclusive_prefix_sum(sources, F.lit(1), ["is_null", "source"])
    weight_index = (F.col("total_before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    seed: int = 42,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, omitting the text.

    A budget of ``total_share`` times the corpus word count is allocated by ``weights``, a table of
    ``(source, weight)``. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources. Sources without a positive weight are not sampled.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``, the source's
    ``target``, ``copies``, and ``taken`` in words. Null sources and ids are treated as ordinary
    values. Documents without words are never sampled. Duplicates by id, source and text all count
    towards the source size but produce one row here; each duplicate is sampled ``copies`` times.
    """
    size = F.size(split_words(F.col("text"))).cast("long")
    doc_sizes = stage_as_parquet(
        docs.groupBy(
            "doc_id", "source", *alias_columns(text_hash=F.xxhash64("text"), size=size)
        ).count(),
        "mix-sizes",
    )
    targets = _compute_source_targets(doc_sizes, weights, total_share, max_epochs)

    # Wrap the join key in a struct to make the join null-safe.
    doc_sizes, targets = (
        df.withColumn("key", F.struct("source")) for df in (doc_sizes, targets)
    )
    doc_sizes = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    ).drop("count")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    with_targets = salted_lookup_join(
        doc_sizes, targets.drop("source", "count"), ["key"], "draw", counts=targets
    )
    with_prefix_sums = with_exclusive_prefix_sum(
        with_targets.withColumn("expected", rate.cast(DECIMAL_TYPE)).drop("key"),
        F.col("expected"),
        order=["size", "draw", "doc_id"],
        by="source",
    )
    start = F.col("total_before") + hash_uniform(seed, F.col("source")).cast(
        DECIMAL_TYPE
    )
    copies = F.floor(start % 1 + F.col("expected")).cast("long")
    return with_prefix_sums.select(
        *("doc_id", "source", "text_hash", "size", "source_size", "target"),
        *alias_columns(copies=copies, taken=copies * F.col("size")),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    seed: int = 42,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as often as :func:`plan_mix` specifies."""
    plan = plan_mix(docs, weights, total_share, max_epochs, seed).filter(
        F.col("copies") > 0
    )
    copy_counts = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("unit"), "copies"
    )
    join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    sampled = pack_rows(docs, unit=join_key).join(copy_counts, "unit")
    return unpack_rows(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return the document ``count``, ``source_size`` and ``target`` for each source.

    Uses water-filling: each target is ``level * weight``, up to the source's cap, and the level is
    raised until the uncapped sources absorb the excess. Each pass reads only the per-source table.
    """
    valid_weights = weights.filter(is_finite("weight") & (F.col("weight") > 0))
    valid_weights = valid_weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = stage_as_parquet(
        doc_sizes.groupBy("source")
        .agg(
            *alias_columns(
                count=F.count("*"), source_size=F.sum(F.col("size") * F.col("count"))
            )
        )
        .join(valid_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"),
        "mix-sources",
    )
    weight = F.zeroifnull("weight")
    cap = F.col("source_size") * float(max_epochs)

    level, n_capped = 0.0, -1
    while True:
        capped = cap <= weight * level
        remaining = F.sum("source_size") * total_share - F.sum(
            F.when(capped, cap).otherwise(0)
        )
        stats = sources.agg(
            F.count_if(capped), F.try_divide(remaining, F.sum(F.when(~capped, weight)))
        )
        next_n_capped, next_level = stats.head()
        if next_n_capped <= n_capped or next_level is None:
            break
        level, n_capped = next_level, next_n_capped
    target = F.least(cap, weight * level).alias("target")
    return sources.select("source", "count", "source_size", target)
