"""Tests for correlations, connected components and LSH, including skewed watchlists and buckets."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key, prices, run_sql
from tickerloom.operators import skew
from tickerloom.operators.components import _contract_batches, find_component_roots
from tickerloom.operators.correlations import watchlist_correlations
from tickerloom.operators.groups import map_groups
from tickerloom.operators.returns import daily_returns
from tickerloom.operators.twins import _LshSearch, find_correlated_pairs
from tickerloom.operators.watchlists import portfolio_metrics
from tickerloom.queries.performance import drawdown_series
from tickerloom.queries.watchlists import (
    WATCHLIST_CORRELATIONS_SQL,
    WATCHLIST_PORTFOLIO_METRICS_SQL,
    near_twin_search,
)
from tickerloom.sources.tables import read_table


@pytest.fixture
def tiny_batches(spark):
    """Use single-row Arrow batches so all graph contraction happens in the distributed passes."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 1)
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have the hot key 0."""
    key = F.when(F.col("id") < 1000, 0).otherwise(F.col("id") % 500 + 1)
    return spark.range(3000).withColumn("key", key)


def test_salted_lookup_join_matches_plain_join(spark, lopsided):
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS value")
    for how in ("inner", "left"):
        salted_df = skew.salted_lookup_join(lopsided, lookup_df, ["key"], "id", how)
        assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_fan_out_join_distributes_hot_key_across_partitions(spark, lopsided):
    series_df = spark.range(1503).selectExpr("id % 501 AS key", "id AS point")
    joined_df = skew.fan_out_join(lopsided, series_df, "key", "id")
    assert_same_rows(joined_df, series_df.join(lopsided, "key"))
    rows = joined_df.select("key", F.spark_partition_id().alias("task")).collect()
    hot_key_counts = Counter(row.task for row in rows if row.key == 0)
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 2


def test_each_pair_in_group_is_assigned_to_exactly_one_small_tile(lopsided):
    members_df = lopsided.where("id BETWEEN 900 AND 1001")
    tiles = {}
    for row in skew.with_tiles(members_df, ["key"], "id", block_rows=10).collect():
        tiles.setdefault((row.key, row.low_block, row.high_block), []).append(row)
    pairs = [
        tuple(sorted((left.id, right.id)))
        for (_, low_block, high_block), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if low_block == high_block or left.block != right.block
    ]
    assert sorted(pairs) == list(combinations(range(900, 1000), 2))
    assert max(map(len, tiles.values())) < 40


def test_tiled_correlations_match_reference_sql(spark, odd_dir):
    tables = (read_table(spark, odd_dir, name) for name in ("watchlists", "prices"))
    _, expected = run_sql(odd_dir, WATCHLIST_CORRELATIONS_SQL)
    assert_same_rows(watchlist_correlations(*tables, block_tickers=4), expected)


def test_blockwise_portfolio_metrics_match_reference_sql(spark, odd_dir):
    tables = (read_table(spark, odd_dir, name) for name in ("watchlists", "prices"))
    _, expected = run_sql(odd_dir, WATCHLIST_PORTFOLIO_METRICS_SQL)
    assert_same_rows(portfolio_metrics(*tables, block_tickers=4), expected)


@pytest.mark.parametrize("batches", ["spark", "tiny_batches"])
def test_connected_components_of_chain_star_and_cycle(spark, request, batches):
    request.getfixturevalue(batches)
    chain = [f"c{i:02}" for i in np.random.default_rng(1).permutation(60)]
    spokes = [f"s{i:02}" for i in range(40)]
    edges = [*zip(chain, chain[1:]), *(("zhub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "w"), ("w", "x"), ("y", "x"), ("Ａ", "\U0001f4c8")]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "a string, b string"), "a", "b"
    )
    components = (chain, [*spokes, "zhub"], ["w", "x", "y"], ["Ａ", "\U0001f4c8"])
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(roots_df, expected)


def test_contraction_uses_all_cores_for_small_star_graph(spark, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    n_nonempty_partitions = spark.sparkContext.accumulator(0)

    def contract_batches_spy(batches):
        batches = list(batches)
        n_nonempty_partitions.add(int(bool(batches)))
        return _contract_batches(batches)

    monkeypatch.setattr(
        "tickerloom.operators.components._contract_batches", contract_batches_spy
    )
    edges_df = spark.range(1, 100 * n_cores).withColumn("hub", F.lit(0))
    roots_df = find_component_roots(edges_df, "id", "hub")
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 100 * n_cores)])
    assert n_nonempty_partitions.value >= n_cores


def brute_force_correlated_pairs(returns):
    """Return all ticker pairs with correlation >= 0.9 in each year's full correlation matrix."""
    pairs = {}
    returns = returns.dropna(subset="daily_return").toPandas()
    for year, year_pdf in returns.groupby(
        returns["trade_date"].map(lambda day: day.year)
    ):
        wide_pdf = year_pdf.pivot(
            index="trade_date", columns="ticker", values="daily_return"
        )
        if "BENCH" in wide_pdf and wide_pdf["BENCH"].count() >= 100:
            correlations = wide_pdf.dropna(subset="BENCH").dropna(axis=1).corr().stack()
            matches = correlations[correlations >= 0.9]
            pairs |= {(year, a, b): value for (a, b), value in matches.items() if a < b}
    return pairs


def assert_finds_correlated_pairs(actual, expected):
    actual = {
        key: row.correlation
        for key, row in collect_by_key(actual, *actual.columns[:3]).items()
    }
    assert actual == pytest.approx({key: expected[key] for key in actual})
    assert len(actual) >= 0.97 * len(expected) > 0


@pytest.mark.parametrize("tables", ["large_dir", "sample_dir", "odd_dir"])
def test_lsh_search_recall_against_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force_correlated_pairs(drawdown_series(spark, data_dir))
    assert_finds_correlated_pairs(near_twin_search(spark, data_dir), expected)


def test_lsh_search_with_many_bands_borderline_pairs_and_skewed_buckets(spark):
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(61, 125))
    factor_ids = np.r_[np.repeat(np.arange(60), 2), np.full(60, 60)]
    noise = np.where(factor_ids < 60, 0.31, 0.05)[:, None] * rng.normal(size=(180, 125))
    closes = np.cumprod(1 + (factors[factor_ids] + noise) / 100, axis=1).tolist()
    prices_df = prices(
        spark, BENCH=closes[-1], **{f"T{n}": series for n, series in enumerate(closes)}
    )
    expected = brute_force_correlated_pairs(daily_returns(prices_df))
    assert_finds_correlated_pairs(
        find_correlated_pairs(prices_df, "BENCH", bucket_tickers=8), expected
    )
    borderline_df = find_correlated_pairs(prices_df, "BENCH", bucket_tickers=8).where(
        "correlation < 0.95"
    )
    assert_finds_correlated_pairs(
        borderline_df, {key: value for key, value in expected.items() if value < 0.95}
    )


def test_lsh_search_uses_banding_for_small_inputs():
    assert _LshSearch.sized_for(
        0.01, at_least=0.9, miss_rate=0.005, seed=1
    ).bands.shape == (11, 6)


def test_map_groups_keeps_groups_complete_and_sorted_across_batches(
    lopsided, tiny_batches
):
    def collect_ids(group):
        return pa.table({"key": group["key"][:1], "ids": [group["id"].to_pylist()]})

    input_df = lopsided.where("id % 7 = 0")
    actual_df = map_groups(
        input_df, ["key"], collect_ids, "key long, ids array<long>", order=["id"]
    )
    assert_same_rows(
        actual_df, input_df.groupBy("key").agg(F.sort_array(F.collect_list("id")))
    )
