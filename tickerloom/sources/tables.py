"""Batch and streaming readers that apply the declared input table schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.schemas import INPUT_SCHEMAS

# Text formats must match the schema; a malformed row fails the read instead of turning into nulls.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)

# Maximum files per micro-batch, so a stream checkpoints regularly while processing a backlog.
FILES_PER_BATCH = 10_000


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the input schema for ``table``."""
    reader = spark.read.schema(INPUT_SCHEMAS[table]).options(
        **_FORMAT_OPTIONS[file_format]
    )
    return reader.format(file_format).load(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<table>.parquet``."""
    return read_files(spark, f"{data_dir}/{table}.parquet", table)


def stream_files(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream files recursively from ``landing_dir`` using the input schema for ``table``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).options(
        **_FORMAT_OPTIONS[file_format]
    )
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.format(file_format).load(landing_dir)
