"""Streaming walk-forward prediction that retrains each ticker's models as new bars arrive.

Each micro-batch runs the batch operators on its tickers and scores the dates missing from the
prediction log. Active models are reused until their scheduled retraining, so a daily feed costs
one fit per ticker every ten days. Each prediction is made once, from the data available at that
time. Corrections affect subsequent fits but never rewrite the log. If the feed arrives in date
order without corrections, the predictions match those of the batch walk-forward.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.cluster import cached, repartition_for_sort
from tickerloom.functions.timeline import BY_TICKER
from tickerloom.models.folds import Schedule, with_folds
from tickerloom.models.walk_forward import (
    ALL_LEARNERS,
    SAVED_MODELS_COLUMN,
    score_folds,
    with_batch_windows,
)
from tickerloom.operators.features import (
    FEATURES,
    is_feature_row,
    is_forecast_row,
    with_indicators,
)
from tickerloom.session import temporary_defaults
from tickerloom.sources.keyed_table import KeyedTable, TableSpec
from tickerloom.sources.schemas import (
    BAR_KEY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from tickerloom.streaming.history import BatchTickers, HistoryJob

# Allow tables bucketed by ticker to be joined on ticker and date without a shuffle.
JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

MODELS_IN_FORCE = TableSpec(
    "models",
    schema(ticker=STRING, cut=INT, train_end=DATE, **{SAVED_MODELS_COLUMN: STRING}),
    key=("ticker",),
    series="ticker",
)


class LiveWalkForward(HistoryJob):
    """Maintains the prediction log, with one row per scorable ticker and date.

    ``close_price`` is the close at prediction time; ``known_at`` is the latest input fetch time.
    ``is_forecast`` is false for a prediction backfilled after the next bar had already arrived.
    ``is_late`` marks a date that became scorable only after a later date had been scored.
    ``cut`` and ``train_end`` are the models' training row count and last training date.
    """

    spec = TableSpec(
        "live_calls",
        schema(
            ticker=STRING,
            trade_date=DATE,
            close_price=DOUBLE,
            known_at=TIMESTAMP_NTZ,
            is_forecast=BOOLEAN,
            is_late=BOOLEAN,
            cut=INT,
            train_end=DATE,
            lr_probability=DOUBLE,
            rf_probability=DOUBLE,
            lr_signal=INT,
            rf_signal=INT,
            lr_converged=BOOLEAN,
        ),
        key=BAR_KEY,
        series="ticker",
    )

    def __init__(
        self, spark: SparkSession, folder: str, schedule: Schedule = Schedule()
    ) -> None:
        super().__init__(spark, folder)
        self.schedule = schedule
        self.models = KeyedTable(spark, self.state_folder, MODELS_IN_FORCE).create()

    def update(self, tickers: BatchTickers) -> None:
        """Score the dates missing from the prediction log, retraining models as scheduled."""
        bars = repartition_for_sort(tickers.of(self.bars), "ticker")
        rows = with_batch_windows(self._rows_to_call(bars, tickers.of(self.table)))
        scored = score_folds(_with_models(rows, tickers.of(self.models)), ALL_LEARNERS)
        with temporary_defaults(self.spark, JOIN_SETTINGS), cached(
            scored
        ) as predictions:
            # Write the models first, so that a replayed batch reproduces the same predictions.
            self.models.upsert(
                predictions.filter(F.isnotnull(SAVED_MODELS_COLUMN)),
                keys_are_distinct=True,
            )
            self.table.upsert(predictions, keys_are_distinct=True)

    def _rows_to_call(self, bars: DataFrame, prediction_log: DataFrame) -> DataFrame:
        """Return all feature and forecast rows, with ``cut`` set only on rows pending scoring."""
        logged_keys = prediction_log.select(
            *BAR_KEY, F.col("trade_date").alias("logged_date")
        )
        latest_cols = {
            "known_at": BY_TICKER.overall(F.max("fetched_at")),
            "last_called": BY_TICKER.overall(F.max("logged_date")),
        }
        # Every logged date still has a matching bar here, even if a correction made it unusable.
        features = with_indicators(
            bars.join(logged_keys, list(BAR_KEY), "left").withColumns(latest_cols)
        )

        trade_date = F.col("trade_date")
        cut = F.col("cut")
        train_end = F.when(F.col("position") == cut, BY_TICKER.previous(trade_date))
        return (
            with_folds(
                features.filter(is_feature_row() | is_forecast_row()), self.schedule
            )
            .withColumn("train_end", train_end)
            .select(
                *(*BAR_KEY, *FEATURES, "label", "position", "close_price", "known_at"),
                F.isnull("label").alias("is_forecast"),
                F.coalesce(trade_date < F.col("last_called"), F.lit(False)).alias(
                    "is_late"
                ),
                F.when(F.isnull("logged_date"), cut).alias("cut"),
                BY_TICKER.so_far(F.max("train_end")).alias("train_end"),
            )
        )


def _with_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Join each ticker's active models to the rows of the fold they were trained for."""
    saved_models = models.select(
        F.struct("ticker", "cut", "train_end").alias("fold"), SAVED_MODELS_COLUMN
    )
    # Plain equality would make cut and train_end join keys, forcing Spark to re-sort all rows.
    join_condition = (
        (F.col("ticker") == F.col("fold.ticker"))
        & (F.col("cut") - F.col("fold.cut") == 0)
        & (F.datediff("train_end", "fold.train_end") == 0)
    )
    return rows.join(saved_models, join_condition, "left").drop("fold")
