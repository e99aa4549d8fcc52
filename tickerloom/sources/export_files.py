"""Read and parse provider export files with lines of ``ticker,time,open,high,low,close,volume``.

An export is one text file whose name ends in its id, such as ``export-42.csv`` or
``file_id=42.csv.gz``. Later exports have higher ids. Files are read as plain text rather than as
CSV, because rejected lines must be reported with their line number and original text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.functions.aggregates import alias_columns
from tickerloom.functions.numeric import is_finite
from tickerloom.functions.timeline import Timeline
from tickerloom.sources.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS
from tickerloom.sources.tables import FILES_PER_BATCH
from tickerloom.sources.versions import latest_per_key

LINE_KEY = ("file_id", "line_no")

# Export format: field names, padding characters and accepted value formats.
FIELDS = ("ticker", "time", *PRICE_COLUMNS, "volume")
PADDING = " \r"
HEADER_START = "Ticker"
NULL_VALUES = ("", "NaN")
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# Split on line feeds only. Carriage returns stay in the text and are treated as padding.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_export_text(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw, unnumbered lines of all exports under ``landing_dir``."""
    return _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(landing_dir))


def stream_export_text(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the raw, unnumbered lines of exports as they arrive under ``landing_dir``."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _with_file_metadata(reader.text(landing_dir))


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        *alias_columns(
            path=F.col("_metadata.file_path"),
            split_start=F.col("_metadata.file_block_start"),
            line_text=F.col("value"),
        )
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``line_no`` to lines that are still in their original read order.

    Lines are numbered within each input split and offset by the line count of the file's earlier
    splits, so a very large export is never shuffled into a single task.
    """
    split_key = ("path", "split_start")
    split_window = Window.partitionBy(*split_key).orderBy("read_order")
    lines = raw_lines.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).withColumn("line_in_split", F.row_number().over(split_window))
    prior_line_count = Timeline("path", order="split_start").before(F.sum("count"))
    split_offsets = (
        raw_lines.groupBy(*split_key)
        .count()
        .select(
            *split_key,
            *alias_columns(
                file_id=_file_id(), offset=F.coalesce(prior_line_count, F.lit(0))
            ),
        )
    )
    line_no = (F.col("offset") + F.col("line_in_split")).cast("int")
    return lines.join(split_offsets, list(split_key)).select(
        "file_id", line_no.alias("line_no"), "line_text"
    )


def _file_id() -> Column:
    # A hyphen before the number is a minus sign only if it follows an equals sign.
    id_text = F.regexp_extract("path", r"((?:(?<==)-)?[0-9]+)\.csv[^/]*$", 1)
    missing_id_error = F.raise_error(
        F.concat(F.lit("no file id in the name of "), "path")
    )
    return F.coalesce(id_text.try_cast("bigint"), missing_id_error)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate numbered lines and add the typed bar columns.

    ``status`` is ``skipped`` (blank lines and headers), ``good`` or ``rejected``. Only rejected
    lines keep their text, with a ``reason`` naming the first failed check. The trade date is the
    date as written; any time or UTC offset after it is ignored.
    """
    parts = F.split("line_text", ",", len(FIELDS) + 1)
    raw_fields = {
        f"{name}_text": F.btrim(F.get("parts", index), F.lit(PADDING))
        for index, name in enumerate(FIELDS)
    }
    is_rejected = F.isnotnull("reason")
    status = (
        F.when(_is_skipped(), "skipped").when(is_rejected, "rejected").otherwise("good")
    )
    status_columns = alias_columns(
        line_text=F.when(is_rejected, F.col("line_text")), status=status
    )
    # The generator blocks predicate pushdown. Without it, Spark would rewrite a status filter in
    # terms of the raw line and re-parse that line for every field the status depends on.
    parsed = F.inline(F.array(F.struct(*status_columns, "reason", *BAR_COLUMNS)))
    return (
        lines.withColumn("parts", parts)
        .withColumns(raw_fields)
        .withColumns(_typed_fields())
        .withColumn("reason", _rejection_reason())
        .select(*LINE_KEY, parsed)
    )


def _raw_field(field: str) -> Column:
    return F.col(f"{field}_text")


def _typed_fields() -> dict[str, Column]:
    """Return the typed bar columns, with null for fields that don't match the export format."""

    def cast_if_valid(text: Column, pattern: str, data_type: str) -> Column:
        return F.when(text.rlike(pattern), text.try_cast(data_type))

    return {
        "ticker": _raw_field("ticker"),
        "trade_date": cast_if_valid(
            _raw_field("time").substr(1, 10), DATE_PATTERN, "date"
        ),
        **{
            name: cast_if_valid(_raw_field(name), DECIMAL_PATTERN, "double")
            for name in PRICE_COLUMNS
        },
        "volume": cast_if_valid(_raw_field("volume"), INTEGER_PATTERN, "bigint"),
    }


def _is_skipped() -> Column:
    is_blank = (F.size("parts") == 1) & (_raw_field("ticker") == "")
    return is_blank | (_raw_field("ticker") == HEADER_START)


def _rejection_reason() -> Column:
    def is_malformed(name: str) -> Column:
        return ~_raw_field(name).isin(*NULL_VALUES) & ~F.coalesce(
            is_finite(name), F.lit(False)
        )

    return (
        F.when(_is_skipped(), None)
        .when(F.size("parts") != len(FIELDS), "field_count")
        .when(_raw_field("ticker") == "", "ticker")
        .when(F.isnull("trade_date"), "date")
        .when(F.greatest(*map(is_malformed, PRICE_COLUMNS)), "price")
        .when(is_malformed("volume"), "volume")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their rejection reason and original text."""
    return parsed.filter(F.col("status") == "rejected").select(
        *LINE_KEY, "reason", "line_text"
    )


def exported_bars(parsed: DataFrame) -> DataFrame:
    """Return the latest valid bar per ticker and day, with its source file id and line number."""
    valid_bars = parsed.filter(F.col("status") == "good").select(
        *BAR_COLUMNS, *LINE_KEY
    )
    return latest_per_key(valid_bars, BAR_KEY, LINE_KEY)


def load_log(parsed: DataFrame) -> DataFrame:
    """Summarize each file's line counts by status and the date range of its valid lines."""
    status = F.col("status")
    valid_date = F.when(status == "good", F.col("trade_date"))
    return parsed.groupBy("file_id").agg(
        *alias_columns(
            n_lines=F.count("*"),
            n_skipped=F.count_if(status == "skipped"),
            n_good=F.count_if(status == "good"),
            n_rejected=F.count_if(status == "rejected"),
            first_date=F.min(valid_date),
            last_date=F.max(valid_date),
        )
    )
