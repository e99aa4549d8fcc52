"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import random
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    LAST_DAY,
    assert_same_rows,
    bars,
    collect_by_key,
    column,
    days_ago,
    make_feed_rows,
    random_walk,
    collect_rows,
    table,
    weekdays,
    write_rows,
)
from tickerloom.models.folds import Schedule
from tickerloom.models.pooled import save_logistic, score_logistic, train_logistic
from tickerloom.models.walk_forward import walk_forward
from tickerloom.operators.crossover import fresh_crosses
from tickerloom.operators.features import (
    build_features,
    build_indicators,
    is_forecast_row,
)
from tickerloom.operators.freshness import price_freshness
from tickerloom.operators.metrics import performance_metrics
from tickerloom.operators.run_history import averages_per_run
from tickerloom.queries.prices import upsert_prices
from tickerloom.session import temporary_settings
from tickerloom.sources.export_files import stream_export_text
from tickerloom.sources.feed import provider_bars, rejected_deliveries
from tickerloom.sources.tables import read_table, stream_files
from tickerloom.streaming import retraining
from tickerloom.streaming.figures import LiveCrossover, LiveDirection, LiveMetrics
from tickerloom.streaming.loading import FileIngest, PriceUpserts
from tickerloom.streaming.retraining import LiveWalkForward
from tickerloom.streaming.totals import LiveFreshness, LiveStrategyAverages


class LandingZone:
    """A streaming source directory for one table, with one file per micro-batch."""

    def __init__(self, spark, folder, name="price_feed"):
        self.spark = spark
        self.folder = f"{folder}/landing"
        self.name = name
        self.files = 0

    def deliver(self, job, *batches):
        for rows in batches:
            self.files += 1
            write_rows(f"{self.folder}/{self.files}.parquet", self.name, rows)
        job.catch_up(
            stream_files(self.spark, self.folder, self.name, files_per_batch=1)
        )
        return job

    def scramble(self, job_factory, data_dir):
        """Stream a whole table in random order and uneven batches, restarting the job halfway."""
        records = pq.read_table(f"{data_dir}/{self.name}.parquet").to_pylist()
        rows = [tuple(row.values()) for row in records]
        random.Random(5).shuffle(rows)
        self.deliver(job_factory(), rows[:3], rows[3 : len(rows) // 2])
        return self.deliver(job_factory(), rows[len(rows) // 2 :])


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/tables"


@pytest.fixture(scope="module")
def delivered(spark, odd_dir):
    return provider_bars(read_table(spark, odd_dir, "price_feed"))


def test_price_upserts_match_batch(spark, landing, folder, odd_dir):
    PriceUpserts(spark, folder).store.load(prices=read_table(spark, odd_dir, "prices"))
    store = landing.scramble(lambda: PriceUpserts(spark, folder), odd_dir).store
    assert_same_rows(store.prices.read(), upsert_prices(spark, odd_dir))
    rejected_df = rejected_deliveries(
        read_table(spark, odd_dir, "price_feed")
    ).distinct()
    assert_same_rows(store.rejected_deliveries.read(), rejected_df)


@pytest.mark.parametrize(
    ("job_type", "operator"),
    [(LiveMetrics, performance_metrics), (LiveCrossover, fresh_crosses)],
)
def test_ticker_metrics_match_batch(
    spark, landing, folder, odd_dir, delivered, job_type, operator
):
    job = landing.scramble(lambda: job_type(spark, folder), odd_dir)
    assert_same_rows(job.table.read(), operator(delivered))


def test_direction_predictions_match_batch(
    spark, landing, folder, odd_dir, small_dir, delivered
):
    model = train_logistic(build_features(read_table(spark, small_dir, "prices")))
    save_logistic(spark, model, f"{folder}/model.json")
    job = landing.scramble(
        lambda: LiveDirection(spark, folder, f"{folder}/model.json"), odd_dir
    )
    predictions_df = job.table.read()
    expected_df = score_logistic(
        build_indicators(delivered).filter(is_forecast_row()), model
    )
    assert_same_rows(predictions_df, expected_df.select(*predictions_df.columns))

    assert "WALK" in collect_by_key(predictions_df, "ticker")
    landing.deliver(
        job, make_feed_rows(bars("WALK", [5], [None]), date(2025, 7, 1), 10**6)
    )
    assert "WALK" not in collect_by_key(job.table.read(), "ticker")


def test_freshness_matches_batch(spark, landing, folder, odd_dir, delivered):
    job = landing.scramble(lambda: LiveFreshness(spark, folder), odd_dir)
    for now in (datetime(2025, 6, 30, 18), datetime(2025, 8, 1)):
        status_df = job.status(now).drop("last_fetched_at")
        assert_same_rows(status_df, price_freshness(delivered, delivered, now))


def test_strategy_averages_match_batch(spark, tmp_path, folder, odd_dir):
    landing = LandingZone(spark, tmp_path, "backtest_results")
    job = landing.scramble(lambda: LiveStrategyAverages(spark, folder), odd_dir)
    results_df = read_table(spark, odd_dir, "backtest_results")
    assert_same_rows(job.table.read(), averages_per_run(results_df))


def test_corrections_can_remove_and_restore_ticker(spark, landing, folder):
    job = LiveMetrics(spark, folder)
    days = weekdays(2, date(1969, 12, 31))
    for age_days, closes, expected in [
        (3, [4, 5], [25]),
        (2, [None, None], []),
        (1, [4, 6], [50]),
    ]:
        landing.deliver(
            job,
            make_feed_rows(
                bars("A", closes, days=days), days_ago(age_days), 10 * age_days
            ),
        )
        assert column(job.table.read(), "total_return", "ticker") == expected


@pytest.mark.parametrize("job_type", [LiveMetrics, LiveFreshness, LiveWalkForward])
def test_duplicate_or_invalid_batches_leave_output_unchanged(
    spark, landing, folder, job_type
):
    rows = make_feed_rows(bars("A", random_walk(705, 1)), LAST_DAY, 1)
    job = landing.deliver(job_type(spark, folder), rows)
    initial_output = collect_rows(job.table.read())
    landing.deliver(job, rows[-3:], make_feed_rows(bars(None, [1]), LAST_DAY, 9000))
    assert initial_output
    assert_same_rows(job.table.read(), initial_output)


def test_stream_continues_after_auto_compaction(spark, landing, folder):
    job = PriceUpserts(spark, folder)
    job.store.prices.max_batches = 1
    newer_rows, older_rows, newest_rows = (
        make_feed_rows(bars("A", [close] * num_bars), days_ago(age_days), 10 * age_days)
        for close, num_bars, age_days in [(2, 2, 2), (1, 3, 3), (3, 1, 1)]
    )
    landing.deliver(job, newer_rows, older_rows, older_rows, newest_rows)
    assert job.store.prices.superseded_folders()
    assert column(job.store.prices.read(), "close_price") == [1, 2, 3]


def test_one_new_bar_writes_one_state_row(spark, landing, folder):
    closes = random_walk(1500, 1)
    rows = make_feed_rows(bars("A", closes), LAST_DAY, 1)
    job = landing.deliver(LiveMetrics(spark, folder), rows[:-1], rows[-1:])
    assert [
        pq.read_table(batch.path).num_rows for batch in job.bars.live_batches()
    ] == [1499, 1]
    assert job.table.read().head().total_return == pytest.approx(
        100 * (closes[-1] / closes[0] - 1)
    )


def test_handles_batch_exceeding_max_named_tickers(spark, landing, folder, monkeypatch):
    monkeypatch.setattr("tickerloom.streaming.history.MAX_NAMED_TICKERS", 1)
    first_batch = make_feed_rows(
        bars("A", [4, 5]) + bars("B", [2, 1]) + bars("C", [1, 2]), days_ago(1), 1
    )
    second_batch = make_feed_rows(bars("A", [6]) + bars("B", [3]), LAST_DAY, 10)
    job = landing.deliver(LiveMetrics(spark, folder), first_batch, second_batch)
    assert column(job.table.read(), "total_return", "ticker") == [50, 50, 100]


def test_job_leaves_session_config_unchanged(spark, landing, folder):
    original_conf = spark.conf.getAll
    landing.deliver(
        LiveFreshness(spark, folder), make_feed_rows(bars("A", [1]), LAST_DAY, 1)
    )
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDB" in Path(f"{folder}/_progress/delivery_status/offsets/0").read_text()
    )


def test_batch_replay_after_post_write_failure_is_idempotent(spark, landing, folder):
    class FailAfterWriteJob(LiveMetrics):
        def save(self, batch_df, batch_id):
            super().save(batch_df, batch_id)
            raise ConnectionError

    with pytest.raises(StreamingQueryException):
        landing.deliver(
            FailAfterWriteJob(spark, folder),
            make_feed_rows(bars("A", [4, 5]), days_ago(1), 1),
        )
    job = landing.deliver(
        LiveMetrics(spark, folder), make_feed_rows(bars("B", [2, 1]), LAST_DAY, 5)
    )
    assert column(job.table.read(), "total_return", "ticker") == [25, -50]


def test_export_files_are_ingested_incrementally(spark, tmp_path, folder):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    # The line "cut" is deliberately malformed.
    exports = {
        9: "A,2025-01-03,9,9,9,9,9\ncut\n",
        4: "A,2025-01-03,,,,4,\nA,2025-01-02,,,,4,\n",
    }
    for file_id, text in exports.items():
        (landing_dir / f"{file_id}.csv").write_text(text)
        job = FileIngest(spark, folder)
        job.catch_up(stream_export_text(spark, str(landing_dir)))
    assert column(job.tables.prices.read(), "close_price") == [4, 9]
    assert collect_rows(job.tables.quarantine.read()) == [(9, 2, "field_count", "cut")]
    assert column(job.tables.load_log.read(), "n_good", "file_id") == [2, 1]


SCHEDULE = Schedule(initial_train=40, retrain_every=10)
PREDICTION_COLUMNS = (
    "ticker",
    "trade_date",
    "cut",
    "lr_probability",
    "rf_probability",
    "lr_signal",
    "rf_signal",
)


def test_live_predictions_on_in_order_feed_match_batch_walk_forward(
    spark, landing, folder
):
    closes = random_walk(330, 1)
    volumes = [1000 + day * day % 71 for day in range(330)]
    closes[215], closes[225], volumes[250], volumes[290] = None, 0.0, 0, None
    history = bars("A", closes, volumes)
    history[300] = (*history[300][:2], None, *history[300][3:])
    for start, stop in [(0, 100), (100, 264), (264, 265), (265, 330)]:
        rows = make_feed_rows(history[start:stop], history[stop - 1][1], start)
        job = landing.deliver(LiveWalkForward(spark, folder, SCHEDULE), rows)

    predictions_df = job.table.read()
    expected_df = walk_forward(
        build_features(table(spark, "prices", history)), schedule=SCHEDULE
    )
    labelled_df = predictions_df.filter(F.col("trade_date") < LAST_DAY)
    assert_same_rows(
        labelled_df.select(*PREDICTION_COLUMNS), expected_df.select(*PREDICTION_COLUMNS)
    )
    forecast_dates = column(predictions_df.filter("is_forecast"), "trade_date")
    assert forecast_dates == [history[index][1] for index in (263, 264, 329)]
    assert predictions_df.filter("train_end >= trade_date").isEmpty()


def test_correction_does_not_change_past_predictions_or_active_models(
    spark, landing, folder
):
    history = bars("A", random_walk(260, 2))
    job = LiveWalkForward(spark, folder, SCHEDULE)
    landing.deliver(job, make_feed_rows(history[:243], LAST_DAY, 0))
    initial_predictions = collect_rows(job.table.read())
    corrected_rows = [
        (*row[:-1], row[-1] * (2 + day % 3)) for day, row in enumerate(history[200:230])
    ]
    landing.deliver(job, make_feed_rows(corrected_rows + history[243:], LAST_DAY, 1000))

    predictions_df = job.table.read()
    assert set(initial_predictions) < set(collect_rows(predictions_df))
    uncorrected_df = walk_forward(
        build_features(table(spark, "prices", history)), schedule=SCHEDULE
    )
    prediction_dfs = (predictions_df, uncorrected_df)
    assert_same_rows(
        *(df.filter("cut = 40").select(*PREDICTION_COLUMNS) for df in prediction_dfs)
    )
    refitted_probs, stale_probs = (
        column(df.filter("cut = 50"), "lr_probability") for df in prediction_dfs
    )
    assert refitted_probs != pytest.approx(stale_probs)


def test_backfilled_days_are_scored_once_and_flagged_as_late(spark, landing, folder):
    history = bars("A", random_walk(330, 3))
    job = LiveWalkForward(spark, folder, SCHEDULE)
    landing.deliver(
        job, make_feed_rows(history[20:290] + history[295:], days_ago(1), 0)
    )
    initial_predictions = collect_rows(job.table.read())
    landing.deliver(
        job, make_feed_rows(history[:20] + history[290:295], LAST_DAY, 1000)
    )

    predictions_df = job.table.read()
    assert column(predictions_df, "trade_date") == [row[1] for row in history[239:]]
    assert_same_rows(predictions_df.filter("NOT is_late"), initial_predictions)
    late_df = predictions_df.filter("is_late")
    assert column(late_df, "trade_date") == [
        row[1] for row in history[239:259] + history[290:295]
    ]
    expected_df = walk_forward(
        build_features(table(spark, "prices", history)), schedule=SCHEDULE
    )
    assert_same_rows(
        late_df.select(*PREDICTION_COLUMNS),
        expected_df.join(late_df, "trade_date", "semi").select(*PREDICTION_COLUMNS),
    )


def test_features_are_not_shuffled_or_sorted_until_partitioned_for_training(
    spark, landing, folder, monkeypatch, capsys
):
    history = bars("A", random_walk(260, 2))
    original_cached = retraining.cached
    job = LiveWalkForward(spark, folder, SCHEDULE)
    landing.deliver(job, make_feed_rows(history[:243], LAST_DAY, 0))

    def explain_and_cache(df):
        df.explain()
        return original_cached(df)

    monkeypatch.setattr(retraining, "cached", explain_and_cache)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        landing.deliver(job, make_feed_rows(history[243:], LAST_DAY, 1000))
    plan_after_indicators = capsys.readouterr().out.partition("sum(close_price")[0]
    assert re.findall(r"- (Sort|Exchange) ", plan_after_indicators) == [
        "Sort",
        "Exchange",
    ]
    assert column(job.table.read(), "trade_date") == [row[1] for row in history[239:]]


def test_freshness_reads_large_files_in_small_splits(spark, landing, folder):
    split_sizes = []

    class LiveFreshnessSpy(LiveFreshness):
        def save(self, batch_df, batch_id):
            split_sizes.append(
                batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
            )
            super().save(batch_df, batch_id)

    landing.deliver(
        LiveFreshnessSpy(spark, folder), make_feed_rows(bars("A", [1]), LAST_DAY, 1)
    )
    assert set(split_sizes) == {str(8 * 2**20)}
