"""Tests for the CLI commands, run in the order a user would run them."""

import re
from pathlib import Path

from tests.support import assert_same_rows, write_rows
from tickerloom.cli import main
from tickerloom.queries.catalog import all_queries
from tickerloom.queries.performance import performance_metrics
from tickerloom.sources.store import Store
from tickerloom.sources.tables import read_table
from tickerloom.streaming.figures import LiveDirection


def run(command):
    main(command.split())


def test_end_to_end_from_historical_load_to_streaming_predictions(
    spark, small_dir, tmp_path, capsys
):
    store_path = f"{tmp_path}/store"
    model_path = f"{tmp_path}/model.json"
    feed_path = f"{small_dir}/price_feed.parquet"
    run(f"load prices {small_dir}/prices.parquet --store {store_path}")
    run(
        f"analyze --store {store_path} --feed {feed_path} --watchlists {small_dir}/watchlists.parquet"
        f" --benchmark BENCH --run-at 2025-06-30T18:00 --no-models --output {tmp_path}/run"
    )
    assert "ma_crossover" in capsys.readouterr().out

    pre_compaction_df = Store(spark, store_path).prices.read()
    run(f"compact --store {store_path}")
    assert f"{store_path}/prices/generation=0" in capsys.readouterr().out
    assert_same_rows(Store(spark, store_path).prices.read(), pre_compaction_df)

    run(f"train --store {store_path} --model {model_path}")
    rows = read_table(spark, small_dir, "price_feed").collect()
    write_rows(tmp_path / "landing" / "all.parquet", "price_feed", rows)
    run(
        f"stream direction --landing {tmp_path}/landing --tables {store_path} --model {model_path}"
    )
    assert not LiveDirection(spark, store_path, model_path).table.read().isEmpty()


def test_rankings_ticker_filter_does_not_apply_to_strategy_averages(
    spark, odd_dir, tmp_path, capsys
):
    run(f"load backtest_results {odd_dir}/backtest_results.parquet --store {tmp_path}")
    run(f"rankings --store {tmp_path} --tickers OLD")
    leaderboard, window_check, averages = capsys.readouterr().out.strip().split("\n\n")
    assert re.findall(r"\|OLD +\|\S+\|(\d) +\|(\w+)", leaderboard) == [
        ("1", "ma_crossover"),
        ("2", "buy_and_hold"),
    ]
    assert "true" in window_check and "WALK" not in leaderboard + window_check
    assert "random_forest" in averages


def test_evaluate_single_ticker(spark, small_dir, tmp_path):
    run(
        f"evaluate --feed {small_dir}/price_feed.parquet --tickers BENCH --end 2025-06-30"
        f" --period 2y --initial-train 100 --retrain-every 50 --output {tmp_path}/out"
    )
    assert [row.ticker for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        "BENCH"
    ]


def test_ingest_prints_load_log(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "export-77.csv").write_text("A,2025-01-02,1,1,1,1,1\n")
    run(f"ingest --landing {tmp_path}/landing --tables {tmp_path}/tables")
    assert "77|" in capsys.readouterr().out


def test_query_writes_result(spark, small_dir, tmp_path):
    run(f"query performance_metrics --data-dir {small_dir} --output {tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), performance_metrics(spark, small_dir)
    )


def test_query_docs_match_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    descriptions = dict(
        re.findall(r"^\| `(\w+)` \| .+? \| (.+) \|$", guide, re.MULTILINE)
    )
    assert descriptions == {
        name: query.__doc__ for name, query in all_queries().items()
    }
