"""Tests for the ``python -m tickerloom.llm`` CLI."""

from tests.support import assert_same_rows
from tickerloom.llm import queries
from tickerloom.llm.__main__ import main


def test_writes_query_result_to_new_directory(spark, small_dir, tmp_path):
    main(["span_dedup", "--data-dir", small_dir, "--output", f"{tmp_path}/cleaned"])
    output_df = spark.read.parquet(f"{tmp_path}/cleaned")
    assert_same_rows(output_df, queries.span_dedup(spark, small_dir))
