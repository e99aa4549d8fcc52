"""Line-level deduplication: uses winnowing to remove runs of lines seen earlier in the corpus.

1. **Winnow.** Each window of ``min_lines`` line hashes selects its minimum as a fingerprint
   (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Two copies
   of a run of that length always select the same line, yet only about ``2 / (min_lines + 1)`` of
   all lines are selected. A line may be a whole paragraph, so each shorter run with at least
   ``min_words`` words also selects its minimum.
2. **Join** positions on fingerprint. Most fingerprints are unique and are filtered out here.
3. **Extend** each match to the surrounding lines. Pairwise comparison would be quadratic, and
   comparing only with the first occurrence would miss a run whose fingerprint first appears in a
   different context. Instead, all positions are extended together: for each possible extension to
   a qualifying run, the positions that still match form a group.
4. **Delete** all but the earliest run in each group. Fingerprints are at most one window apart, so
   their extensions overlap and cover duplicate runs of any length.

Uses only built-in Spark functions. Texts are shuffled once, for the join with their deletions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.functions.aggregates import alias_columns
from tickerloom.llm.frames import WHITE_SPACE, let, pack_rows, unpack_rows
from tickerloom.operators.skew import salted_lookup_join

MIN_LINES = 3

# The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int | None = None
) -> DataFrame:
    """Remove every run of lines that also starts at an earlier position in the corpus.

    A run is at least ``min_lines`` lines, or fewer with at least ``min_words`` words. ``min_words``
    defaults to ``min_lines`` (one word per line), so a passage qualifies regardless of how many
    lines it spans. Anything shorter, such as a single heading or bracket, is kept.

    Positions are ordered by ``doc_id``, then by line number. Lines are trimmed before comparison.
    Blank lines are ignored when matching and are removed only if they fall inside a removed run.

    Rewrites ``text`` and adds ``removed_lines``, the zero-based line numbers. A null text stays
    null, and a text with all lines removed becomes empty. Duplicate rows are treated as one
    document and get the same result. Rows with a null id are excluded and pass through unchanged.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    min_words = min_lines if min_words is None else min_words
    texts = docs.select("doc_id", "text").dropna()
    fingerprints = stage_as_parquet(
        select_fingerprints(texts, min_lines, min_words), "line-fingerprints"
    )
    duplicate_counts = (
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    with_salt_key = fingerprints.withColumn("place", F.xxhash64("doc_id", "line"))
    matches = salted_lookup_join(
        with_salt_key,
        duplicate_counts,
        ["fingerprint"],
        "place",
        counts=duplicate_counts,
    )

    runs = stage_as_parquet(_expand_matches(matches, min_lines, min_words), "line-runs")
    position_key = [*DOCUMENT_KEY, "first_line", "last_line"]
    first_occurrences = (
        runs.groupBy("run")
        .agg(F.min(F.struct(*position_key)).alias("at"))
        .select("at.*")
    )
    deletions = (
        runs.join(first_occurrences, position_key, "left_anti")
        .select(
            *DOCUMENT_KEY,
            F.explode(F.sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )

    rows = pack_rows(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))
    text = F.col("row.text")
    removed_lines = F.col("removed")
    return unpack_rows(
        rows.join(deletions, list(DOCUMENT_KEY), "left"),
        text=F.when(removed_lines.isNull(), text).otherwise(
            _remove_lines(text, removed_lines)
        ),
        removed_lines=F.coalesce(removed_lines, F.array().cast("array<int>")),
    )


def select_fingerprints(
    docs: DataFrame, window_size: int, min_words: int | None = None
) -> DataFrame:
    """Return each selected ``line`` with its ``fingerprint`` and the lines ``before`` and ``after``.

    One line is selected per window and, if ``min_words`` is set, per shorter run with that many
    words. Ties for the minimum hash go to the last line. ``n_words`` is capped at ``min_words``.
    """

    def parse_line(line: Column, line_number: Column) -> Column:
        def build_line_struct(trimmed: Column) -> Column:
            n_words = F.size(F.split(trimmed, f"[{WHITE_SPACE}]+", min_words or 1))
            fields = alias_columns(
                hash=F.xxhash64(trimmed), number=line_number, n_words=n_words
            )
            return F.when(trimmed != "", F.struct(*fields))

        return let(F.btrim(line, F.lit(WHITE_SPACE)), build_line_struct)

    def winnow(lines: Column) -> Column:
        def find_min_indices(length: int) -> Column:
            def find_min_index(_: Column, start: Column) -> Column:
                run = F.slice(lines, start + 1, length)
                reversed_hashes = F.reverse(run["hash"])
                from_end = F.array_position(
                    reversed_hashes, F.array_min(reversed_hashes)
                ).cast("int")
                return F.when(
                    _meets_min_length(run, window_size, min_words),
                    start + length - from_end,
                )

            start_lines = F.slice(
                lines, 1, F.greatest(F.size(lines) - length + 1, F.lit(0))
            )
            return F.transform(start_lines, find_min_index)

        def with_context(index: Column) -> Column:
            n_before = F.least(index, F.lit(window_size - 1))
            return F.struct(
                *alias_columns(
                    fingerprint=lines[index]["hash"], line=lines[index]["number"]
                ),
                lines[index]["n_words"].alias("n_words"),
                F.slice(lines, index - n_before + 1, n_before).alias("before"),
                F.slice(lines, index + 2, window_size - 1).alias("after"),
            )

        selected_indices = F.array_compact(
            F.concat(*map(find_min_indices, range(1, window_size + 1)))
        )
        return F.transform(F.array_distinct(selected_indices), with_context)

    lines = F.array_compact(F.transform(F.split("text", "\n"), parse_line))
    keyed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return keyed_docs.select(*DOCUMENT_KEY, F.inline(let(lines, winnow)))


def _meets_min_length(lines: Column, window_size: int, min_words: int | None) -> Column:
    """Return whether the lines fill a window or contain at least ``min_words`` words."""
    is_full_window = F.size(lines) == window_size
    if min_words is None:
        return is_full_window
    n_words = F.aggregate(
        lines["n_words"], F.lit(0), lambda total, count: total + count
    )
    return is_full_window | (n_words >= min_words)


def _expand_matches(matches: DataFrame, window_size: int, min_words: int) -> DataFrame:
    """Expand each fingerprint in both directions into every ``run`` of up to ``window_size`` lines.

    Runs that contain a smaller hash are skipped, since that fingerprint covers them.
    """
    line_fields = alias_columns(
        hash=F.col("fingerprint"), number=F.col("line"), n_words=F.col("n_words")
    )
    n_before = F.col("n_before")
    max_after = F.least(F.size("after"), window_size - 1 - n_before)
    lines = F.concat(
        F.slice("before", F.size("before") - n_before + 1, n_before),
        F.array(F.struct(*line_fields)),
        F.slice("after", 1, F.col("n_after")),
    )
    hashes = F.col("lines.hash")
    line_numbers = F.col("lines.number")
    run_bounds = alias_columns(
        first_line=F.array_min(line_numbers), last_line=F.array_max(line_numbers)
    )
    return (
        matches.withColumn(
            "n_before", F.explode(F.sequence(F.lit(0), F.size("before")))
        )
        .withColumn("n_after", F.explode(F.sequence(F.lit(0), max_after)))
        .withColumn("lines", lines)
        .filter(F.array_min(hashes) == F.col("fingerprint"))
        .filter(_meets_min_length(F.col("lines"), window_size, min_words))
        .select(*DOCUMENT_KEY, F.xxhash64(hashes).alias("run"), *run_bounds)
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining)
