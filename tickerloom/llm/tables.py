"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.locations import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Spark's default minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Like :func:`read_table`, but repartition tables too small to give each core an input split."""
    df = read_table(spark, data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = Location(spark, f"{data_dir}/{table}.parquet").size()
    return df.repartition(n_cores) if n_bytes < n_cores * MIN_SPLIT_BYTES else df
