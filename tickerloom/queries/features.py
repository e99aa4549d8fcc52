"""Queries for the direction models' features and walk-forward folds."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import folds
from tickerloom.operators import features
from tickerloom.queries import sql_parts as sql
from tickerloom.sources.tables import read_table

_WITH_FEATURES = f"WITH {sql.STORED_QUOTES}, {sql.BARS}, {sql.FEATURES}"

_WITH_FOLDS = f"""{_WITH_FEATURES},
tested AS (SELECT *, row_no - row_no % 10 AS cut FROM features WHERE row_no >= 500),
trained AS (
  SELECT * FROM features JOIN (SELECT DISTINCT ticker, cut FROM tested) USING (ticker)
  WHERE row_no < cut
)"""


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend, momentum, volatility and volume indicators per bar, including the latest."""
    return features.technical_indicators(read_table(spark, data_dir, "prices"))


TECHNICAL_INDICATORS_SQL = f"""{_WITH_FEATURES}
SELECT ticker, trade_date, daily_return, {sql.FEATURE_COLUMNS} FROM indicators"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows with six non-null features, labeled by whether the next close rose."""
    return features.build_features(read_table(spark, data_dir, "prices"))


BUILD_FEATURES_SQL = f"{_WITH_FEATURES} SELECT * EXCLUDE row_no FROM features"


def model_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ticker has enough history to model, and count rows dropped as invalid."""
    return folds.check_min_history(read_table(spark, data_dir, "prices"))


MODEL_HISTORY_GATE_SQL = f"""{_WITH_FEATURES}
SELECT ticker, count(*) FILTER (isfinite(close_price)) AS n_bars, count(row_no) AS n_feature_rows,
       greatest(n_bars - 200, 0) - n_feature_rows AS n_dropped, n_feature_rows > 500 AS eligible,
       min(trade_date) FILTER (row_no = 500) AS first_scored_date
FROM prices LEFT JOIN features USING (ticker, trade_date) GROUP BY ticker"""


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fold's train and test date ranges, to verify there is no look-ahead leakage."""
    return folds.list_folds(build_features(spark, data_dir))


WALK_FORWARD_FOLDS_SQL = f"""{_WITH_FOLDS}
SELECT ticker, cut, train_start, train_end, test_start, test_end, n_test, train_up_share
FROM (SELECT ticker, cut, min(trade_date) AS train_start, max(trade_date) AS train_end,
             avg(label) AS train_up_share FROM trained GROUP BY 1, 2)
JOIN (SELECT ticker, cut, min(trade_date) AS test_start, max(trade_date) AS test_end,
             count(*)::INT AS n_test FROM tested GROUP BY 1, 2) USING (ticker, cut)"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each test row using only statistics from its fold's training data."""
    return folds.standardize_by_fold(build_features(spark, data_dir))


_MOMENTS = ", ".join(
    f"avg({name}) AS {name}_mean, stddev_pop({name}) AS {name}_deviation"
    for name in features.FEATURES
)
_SCALED = ", ".join(
    f"({name} - {name}_mean) / if({name}_deviation < 1e-12, 1, {name}_deviation) AS {name}"
    for name in features.FEATURES
)
STANDARDIZE_FEATURES_SQL = f"""{_WITH_FOLDS}
SELECT ticker, trade_date, cut, {_SCALED}, label
FROM tested JOIN (SELECT ticker, cut, {_MOMENTS} FROM trained GROUP BY 1, 2) USING (ticker, cut)"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the next day's direction by year, across all tickers."""
    return features.label_correlations(build_features(spark, data_dir))


FEATURE_LABEL_CORRELATION_SQL = f"""{_WITH_FEATURES}
SELECT year(trade_date)::INT AS year, feature, count(*) AS n_rows, avg(label) AS up_share,
       avg(value) FILTER (label = 1) AS mean_up, avg(value) FILTER (label = 0) AS mean_down,
       if(least(stddev_pop(value), stddev_pop(label)) >= 1e-12, corr(value, label), NULL)
         AS correlation
FROM features UNPIVOT (value FOR feature IN ({sql.FEATURE_COLUMNS})) GROUP BY 1, 2"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median and tail quantiles by year, to detect drift and outliers."""
    return features.feature_quantiles(build_features(spark, data_dir))
