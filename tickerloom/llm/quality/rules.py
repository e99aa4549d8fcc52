"""Quality rules using only built-in Spark functions: base counts and an n-gram likelihood ratio.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets models trusted
documents and another the raw corpus (as in Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is its log-likelihood ratio under the two models,
per n-gram, and it is kept if the score meets a threshold. There is no random sampling.

Fitting shuffles each text at most once, to join with the trusted ids. Applying the rules is a
projection, so it also works on streaming DataFrames.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.llm.frames import (
    WORD_PATTERN,
    let,
    pack_rows,
    unpack_rows,
    with_exclusive_prefix_sum,
    split_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# One in this many trusted documents is held out of the multinomial to calibrate the threshold.
CALIBRATION_EVERY = 5

# The trusted multinomial is smoothed with this many pseudo-counts per bucket, distributed as in
# the raw corpus, so sparse buckets have little effect on the score.
PRIOR_PER_BUCKET = 4

# Weights are quantised to integer multiples of this unit, so that their sums are exact.
WEIGHT_UNIT = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Per-bucket log-ratios, in ``WEIGHT_UNIT``, and the minimum score to keep a document."""

    weights: tuple[int, ...]
    threshold: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 15,
        *,
        loss: float = 0.005,
    ) -> QualityRules:
        """Fit the rules by comparing all ``docs`` with those whose ``doc_id`` is in ``trusted``.

        The raw multinomial is fitted on all documents, and the trusted one on the trusted documents
        that aren't held out. The threshold is the ``loss`` quantile of the held-out scores. If
        there are no held-out scores, only the base rules apply.
        """
        if not 0 <= loss <= 1:
            raise ValueError(f"loss must be between 0 and 1, not {loss}")
        docs = docs.select("doc_id", "text")
        # Use a shuffle hash join to avoid sorting the texts.
        trusted_ids = trusted.select("doc_id").dropna().distinct().hint("shuffle_hash")
        is_held_out = F.pmod(F.xxhash64("doc_id"), CALIBRATION_EVERY) == 0
        is_training = F.isnotnull("doc_id") & ~is_held_out
        texts = (
            docs.filter(is_training)
            .join(trusted_ids.withColumn("is_trusted", F.lit(True)), "doc_id", "left")
            .unionByName(docs.filter(~is_training), allowMissingColumns=True)
        )

        words = F.col("words")
        word_pairs = F.inline(F.arrays_zip(words, _drop_first(words))).alias(
            "word", "next"
        )
        unigram, bigram = _ngram_buckets(
            F.xxhash64("word"), F.xxhash64("next"), buckets
        )
        ngrams = F.explode(F.array(unigram, F.when(F.isnotnull("next"), bigram)))
        counts = (
            texts.withColumn("words", split_words(F.col("text")))
            .select("is_trusted", word_pairs)
            .select("is_trusted", ngrams.alias("bucket"))
            .dropna(subset="bucket")
            .groupBy("bucket")
            .agg(F.count("*"), F.count("is_trusted"))
        )
        rules = cls(_log_ratios(counts.collect(), buckets))

        score = F.when(~F.col("base_failed"), F.col("log_ratio")).alias("score")
        scored = rules.apply(docs.filter(is_held_out)).select("doc_id", score)
        scores = stage_as_parquet(
            scored.join(trusted_ids, "doc_id", "left_semi").select("score"), "scores"
        )
        threshold = _exact_quantile(scores.dropna(), loss)
        return rules if threshold is None else replace(rules, threshold=threshold)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the base counts, score and filter flags, computed over each full text.

        ===============  ====================================================================
        n_words          Runs of characters other than ASCII whitespace
        word_chars       Code points in words
        n_symbols        Characters in ``#*$%&|<>``
        n_dup_lines      Non-blank lines that duplicate an earlier line
        n_repeat_words   Words in a three-word window that occurs more than once in the text
        log_ratio        The score; null for a text without words
        base_failed      Fewer than 50 words, or over half of them in repeated windows
        kept             Passed the base rules, and scored at least the threshold
        ===============  ====================================================================

        A null text is treated as empty and fails. Rows are evaluated independently, so ids may be
        null or duplicated. The cost per row is at most O(n log n) in its number of words.
        """
        packed = pack_rows(docs, figures=let(split_words(F.col("text")), self._figures))
        metrics = {name: F.col("figures")[name] for name in (*BASE_COUNTS, "log_ratio")}
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        passed = ~base_failed & (metrics["log_ratio"] >= self.threshold)
        return unpack_rows(packed, **metrics, base_failed=base_failed, kept=passed)

    def _figures(self, words: Column) -> Column:
        text = F.coalesce("text", F.lit(""))
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

        def build_metrics(hashes: Column) -> Column:
            counts = (
                F.size(words),
                F.length(F.concat_ws("", words)),
                F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                let(
                    lines,
                    lambda values: F.size(values) - F.size(F.array_distinct(values)),
                ),
                _count_repeated_words(words, hashes),
            )
            count_columns = {
                name: count.cast("long") for name, count in zip(BASE_COUNTS, counts)
            }
            return F.struct(
                *alias_columns(**count_columns, log_ratio=self._log_ratio(hashes))
            )

        return let(F.transform(words, lambda word: F.xxhash64(word)), build_metrics)

    def _log_ratio(self, hashes: Column) -> Column:
        # One JSON string is much faster to send to the JVM than a literal per weight, and is parsed once.
        weights = F.from_json(
            F.lit(json.dumps(self.weights, separators=",:")), "array<int>"
        )

        def score_word(word_hash: Column, next_hash: Column) -> Column:
            unigram, bigram = (
                F.get(weights, i)
                for i in _ngram_buckets(word_hash, next_hash, len(self.weights))
            )
            return unigram + F.when(next_hash.isNull(), 0).otherwise(bigram)

        word_scores = F.zip_with(hashes, _drop_first(hashes), score_word)
        total = F.aggregate(word_scores, F.lit(0).cast("long"), lambda acc, x: acc + x)
        return F.when(
            F.size(hashes) > 0, total * WEIGHT_UNIT / (2 * F.size(hashes) - 1)
        )


def _exact_quantile(scores: DataFrame, quantile: float) -> float | None:
    """Return the exact discrete ``quantile`` of ``score``, or ``None`` if there are no rows.

    Equivalent to ``percentile_disc``, but avoids collecting all scores in a single task.
    """
    cumulative = with_exclusive_prefix_sum(
        scores.groupBy("score").count(), F.col("count"), ["score"]
    )
    upper_tail = cumulative.filter(
        F.col("total_before") + F.col("count") >= quantile * scores.count()
    )
    return upper_tail.agg(F.min("score")).head()[0]


def _log_ratios(counts: list[tuple[int, int, int]], buckets: int) -> tuple[int, ...]:
    """Compute each bucket's weight from ``(bucket, raw_count, trusted_count)`` rows."""
    n_raw, n_trusted = (sum(row[i] for row in counts) for i in (1, 2))
    prior = PRIOR_PER_BUCKET * buckets
    weights = [0] * buckets
    for bucket, raw_count, trusted_count in counts:
        raw_prob = raw_count / n_raw
        trusted_prob = (trusted_count + prior * raw_prob) / (n_trusted + prior)
        weights[bucket] = round(math.log(trusted_prob / raw_prob) / WEIGHT_UNIT)
    return tuple(weights)


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _ngram_buckets(word_hash: Column, next_hash: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram buckets, given the hashes of a word and the next word."""
    return [
        F.pmod(ngram, buckets).cast("int")
        for ngram in (word_hash, F.xxhash64(word_hash, next_hash))
    ]


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting.

    Integers sort much faster than strings, so each window is first packed into a long: a hash in
    the high bits and its position in the low bits. Only hash matches are then compared as text.
    """

    def pack_window(first_hash: Column, pos: Column) -> Column:
        next_hashes = (
            F.get(hashes, pos + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return F.shiftleft(F.xxhash64(first_hash, *next_hashes), 32).bitwiseOR(pos)

    def unpack_window(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            *alias_columns(
                text=F.concat_ws(" ", F.slice(words, pos + 1, REPEAT_WINDOW)), at=pos
            )
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda pos, i: F.least(F.lit(REPEAT_WINDOW), pos - F.get(starts, i - 1)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    first_hashes = F.slice(
        hashes, 1, F.greatest(F.size(hashes) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _find_duplicates(
        F.transform(first_hashes, pack_window), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_window), lambda window: window["text"]
    )
    return let(F.sort_array(duplicates["at"]), count_covered_words)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate ``key``. Sorting the values must order them by key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)
