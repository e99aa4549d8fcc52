"""Tests for the documented error bounds and invariants of approximate or non-unique results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_by_key, prices, random_walk, run_sql
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.risk_profiles import CLUSTER_FEATURES, risk_profiles
from tickerloom.queries import features, performance
from tickerloom.queries.prices import approx_feed_coverage


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(values, estimates, error):
    values = np.sort(values)
    for quantile, estimate in estimates.items():
        lower_index = max(math.floor((quantile - error) * len(values)) - 1, 0)
        upper_index = min(math.ceil((quantile + error) * len(values)), len(values) - 1)
        assert values[lower_index] <= estimate <= values[upper_index]


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    features_df = features.build_features(spark, data_dir).withColumn(
        "year", F.year("trade_date")
    )
    features_by_year = dict(list(features_df.toPandas().groupby("year")))
    estimates = collect_by_key(
        features.approx_feature_quantiles(spark, data_dir), "year", "feature"
    )
    assert len(estimates) == 6 * len(features_by_year)
    for (year, feature), row in estimates.items():
        assert row.n_rows == len(features_by_year[year])
        quantiles = {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}
        assert_near_quantiles(features_by_year[year][feature], quantiles, error=0.001)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    returns_pdf = (
        performance.drawdown_series(spark, data_dir)
        .dropna(subset="daily_return")
        .toPandas()
    )
    estimates = collect_by_key(
        performance.approx_return_quantiles(spark, data_dir), "trade_date"
    )
    assert set(estimates) == set(returns_pdf["trade_date"])
    for day, values in returns_pdf.groupby("trade_date")["daily_return"]:
        row = estimates[day]
        assert row.n_returns == len(values)
        assert_near_quantiles(
            values, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}, error=0.005
        )


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT date_trunc('month', fetched_at)::DATE, count(*), count(DISTINCT ticker),
                  count(DISTINCT (ticker, bar_time::DATE))
           FROM price_feed WHERE ticker IS NOT NULL AND bar_time IS NOT NULL GROUP BY 1""",
    )
    estimates = collect_by_key(approx_feed_coverage(spark, data_dir), "month_start")
    assert len(estimates) == len(exact_rows)
    for month, n_rows, *distinct_counts in exact_rows:
        assert estimates[month].n_rows == n_rows
        assert list(estimates[month][2:]) == pytest.approx(distinct_counts, rel=0.03)


def test_risk_clusters_converge_and_are_numbered_by_volatility(spark, data_dir):
    profiles_pdf = (
        performance.risk_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("ticker")
    )
    metrics = (
        performance.performance_metrics(spark, data_dir)
        .where("n_bars >= 200")
        .toPandas()
    )
    metrics = metrics.set_index("ticker")[list(CLUSTER_FEATURES.values())].dropna()
    points = profiles_pdf.loc[metrics.index, list(CLUSTER_FEATURES)]
    assert len(profiles_pdf) == len(metrics)
    z_scores = (metrics - metrics.mean()) / metrics.std(ddof=0)
    np.testing.assert_allclose(points, z_scores, atol=1e-9)

    centroids = profiles_pdf.groupby("cluster")[list(CLUSTER_FEATURES)].mean()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids["volatility_z"].is_monotonic_increasing
    offsets = (
        profiles_pdf[list(CLUSTER_FEATURES)].to_numpy()[:, None] - centroids.to_numpy()
    )
    distances = np.linalg.norm(offsets, axis=2)
    assert (distances.argmin(axis=1) + 1 == profiles_pdf["cluster"]).all()
    np.testing.assert_allclose(
        profiles_pdf["distance"], distances.min(axis=1), atol=1e-9
    )


def test_risk_profiles_do_not_depend_on_partitioning(spark, sample_dir):
    metrics_df = performance.performance_metrics(spark, sample_dir)
    assert_same_rows(
        risk_profiles(metrics_df), risk_profiles(metrics_df.repartition(7))
    )


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_cluster_count_is_limited_by_distinct_points(spark, different):
    closes = {
        f"T{n}_{copy}": random_walk(210, n)
        for n in range(different)
        for copy in range(3)
    }
    metrics_df = performance_metrics(prices(spark, SHORT=[1, 2, 4], **closes))
    profiles = risk_profiles(metrics_df).collect()
    assert len(profiles) == len(closes)
    assert {row.cluster for row in profiles} == set(range(1, different + 1))
