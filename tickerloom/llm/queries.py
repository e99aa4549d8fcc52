"""Queries that run each corpus operator with production settings on a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import new_scratch_path
from tickerloom.functions.aggregates import alias_columns
from tickerloom.llm.dedup.documents import NearDuplicateDetector
from tickerloom.llm.dedup.lines import remove_repeated_lines
from tickerloom.llm.dedup.sentences import remove_repeated_spans
from tickerloom.llm.html.extractor import MainTextExtractor
from tickerloom.llm.mixing import assign_round_robin_weights, plan_mix
from tickerloom.llm.quality.classifier import MIN_SCORE, QualityClassifier
from tickerloom.llm.quality.rules import BASE_COUNTS, QualityRules
from tickerloom.llm.search.index import PartitionIndex
from tickerloom.llm.tables import read_table, read_texts
from tickerloom.llm.tokens.archive import read_archive, write_archive
from tickerloom.llm.tokens.pieces import PieceCodec

# Training mix: round-robin source weights, a budget of 150% of the corpus, and at most two epochs.
WEIGHT_CYCLE = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2

PIECE_MODEL = "piece_bpe_32k.model"
ARCHIVE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Rows whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_EVERY = 100


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on ``docs``, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    docs = read_texts(spark, data_dir)
    scored = train_quality_classifier(docs, data_dir).score(docs)
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the canonical document of each cluster."""
    clustered = NearDuplicateDetector().classify(read_texts(spark, data_dir))
    is_canonical = F.col("doc_id") == F.col("class_id")
    return clustered.select("doc_id", "class_id", is_canonical.alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_texts(spark, data_dir)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, WEIGHT_CYCLE), TOTAL_SHARE, MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and filter flags, with positive labels as the trusted set."""
    docs = read_texts(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    scored = QualityRules.fit(docs, trusted).apply(docs)
    return scored.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "log_ratio")


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all documents as range-coded token ids, then read back and summarise each one."""
    path = new_scratch_path(spark, "token-archive")
    docs = read_table(spark, data_dir, "documents")
    write_archive(docs, path, get_tokenizer_path(ARCHIVE_TOKENIZER), END_ID)
    archived = read_archive(spark, path, as_bytes=True)
    return archived.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE-dropout, and flag whether the round trip is lossless."""
    codec = PieceCodec(spark, get_tokenizer_path(PIECE_MODEL))
    decoded = codec.decode(codec.encode(read_texts(spark, data_dir)), into="decoded")
    lossless = F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    return decoded.select("doc_id", "token_ids", "n_tokens", lossless)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_texts(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's ten approximate nearest neighbours, with the index's measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(embeddings)
    hits = index.search(embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0))
    return hits.withColumn("index_recall", F.lit(index.recall))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(read_texts(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed)


LINE_DEDUP_SQL = r"""WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
  SELECT doc_id, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare,
         len(regexp_extract_all(line, '[^ \t-\r]+')) AS n_words
  FROM lines WHERE bare <> ''
), windows AS (
  SELECT doc_id, list(number) OVER ahead AS numbers, list(bare) OVER ahead AS bare_lines,
         list(n_words) OVER ahead AS word_counts
  FROM filled
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
  SELECT doc_id, numbers[1] AS first_line, numbers[n] AS last_line, bare_lines[1:n] AS run
  FROM windows, range(1, 4) AS lengths(n)
  WHERE n <= len(numbers) AND list_sum(word_counts[1:n]) >= 3
), repeats AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), removed AS (
  SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS is_removed
  FROM repeats
), cleaned AS (
  SELECT doc_id, count(is_removed) AS n_removed_lines,
         coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text
  FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)"""


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text spans across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_spans(read_texts(spark, data_dir))
    n_chars = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    counts = alias_columns(
        n_removed_spans=F.size("removed_spans").cast("long"), n_removed_chars=n_chars
    )
    return deduplicated.select("doc_id", "text", *counts)
