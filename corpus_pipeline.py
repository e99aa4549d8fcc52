"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the previous stage's output. All but the last return the ``documents`` schema.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import stage_as_parquet
from tickerloom.llm import queries
from tickerloom.llm.dedup.documents import NearDuplicateDetector
from tickerloom.llm.dedup.lines import remove_repeated_lines
from tickerloom.llm.frames import WORD_PATTERN
from tickerloom.llm.mixing import assign_round_robin_weights, mix_sources
from tickerloom.llm.tables import read_texts
from tickerloom.llm.tokens.pieces import PieceCodec
from tickerloom.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Null text is scored as empty."""
    docs = docs.select(*COLUMNS)
    return queries.train_quality_classifier(docs, sf_dir).keep_good(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents this empties.

    ``n_chars`` is recomputed for modified documents. Null and empty texts pass through unchanged.
    """
    has_removed_lines = F.size("removed_lines") > 0
    return (
        remove_repeated_lines(docs.select(*COLUMNS))
        .filter(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    return NearDuplicateDetector().drop(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so that every source approximates its target size.

    Documents with no words are never sampled. A null source is treated as its own group.
    """
    weights = assign_round_robin_weights(docs, queries.WEIGHT_CYCLE)
    return mix_sources(
        docs.select(*COLUMNS), weights, queries.TOTAL_SHARE, queries.MAX_EPOCHS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token IDs, using merge dropout. Null text yields null IDs."""
    codec = PieceCodec(spark, queries.get_tokenizer_path(queries.PIECE_MODEL))
    return codec.encode(docs.select(*COLUMNS)).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
