"""Tests for keyed tables, cache-first refresh and export file ingestion."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.odd_tables import EXPORT_LINES
from tests.support import (
    LAST_DAY,
    assert_same_rows,
    bars,
    collect_by_key,
    column,
    days_ago,
    make_feed_rows,
    prices,
    table,
    weekdays,
)
from tickerloom.operators.freshness import FreshnessRule, price_freshness
from tickerloom.plans import refresh
from tickerloom.plans.ingest import ExportLoader
from tickerloom.sources import export_files
from tickerloom.sources.buckets import BucketSpec
from tickerloom.sources.keyed_table import KeyedTable
from tickerloom.sources.store import METRIC_SNAPSHOTS, PRICES, Store
from tickerloom.sources.tables import FILE_FORMATS, read_files, read_table

DAYS = weekdays(3)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store").create()


def read_close_prices(keyed_table):
    return column(keyed_table.read(), "close_price")


def test_new_table_is_empty_with_expected_schema(store):
    assert store.metric_snapshots.read().collect() == []
    assert store.metric_snapshots.read().schema == METRIC_SNAPSHOTS.schema


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, store):
    store.prices.upsert(table(spark, "prices", bars("A", [10, 11], days=DAYS[:2])))
    before_df = store.prices.read()
    for _ in range(2):
        store.create().prices.upsert(prices(spark, A=[None, 15]))
        assert read_close_prices(store.prices) == [10, None, 15]
    assert column(before_df, "close_price") == [10, 11]


@pytest.mark.parametrize(
    ("bad_rows", "complaint"),
    [
        (bars(None, [2]), "null key"),
        (bars("A", [2]) + bars("A", [3]), "two rows with one key"),
    ],
)
def test_rejected_upsert_leaves_table_unchanged(spark, store, bad_rows, complaint):
    store.prices.upsert(prices(spark, A=[1]))
    with pytest.raises(PySparkException, match=complaint):
        store.prices.upsert(table(spark, "prices", bars("B", [5, 6]) + bad_rows))
    assert read_close_prices(store.prices) == [1]
    store.prices.upsert(prices(spark, A=[4]))
    assert read_close_prices(store.prices) == [4]


@pytest.mark.parametrize("folder", ["generation=0/batch=1", "generation=1/batch=0"])
def test_read_ignores_uncommitted_files(spark, store, folder):
    store.prices.upsert(prices(spark, A=[1]))
    writer = prices(spark, A=[2]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet((store.prices.location / folder).path)
    assert read_close_prices(store.prices) == [1]


def test_compaction_preserves_rows_and_batch_order(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), PRICES, max_batches=11)
    for close in range(13):
        keyed_table.upsert(prices(spark, A=[close]))
        assert read_close_prices(keyed_table) == [close]
    assert keyed_table.superseded_folders() == [f"{tmp_path}/prices/generation=0"]


def test_create_rejects_mismatched_table_definition(spark, tmp_path):
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices" / "_definition").write_text("struct<other:int>")
    with pytest.raises(ValueError, match="was set up as"):
        Store(spark, str(tmp_path)).create()


def test_late_arriving_download_does_not_overwrite_newer_data(spark, store):
    store.prices.upsert(prices(spark, A=[1, 1, 1]))
    newer_rows = make_feed_rows(bars("A", [3]), LAST_DAY, first_id=1)
    older_rows = make_feed_rows(
        bars("A", [2, 2]) + bars(None, [9]), days_ago(1), first_id=2
    )
    for rows in (newer_rows, older_rows + older_rows):
        refresh.merge_feed(store, table(spark, "price_feed", rows))
        store.prices.compact()
    assert read_close_prices(store.prices) == [1, 2, 3]
    assert_same_rows(store.rejected_deliveries.read(), older_rows[-1:])


@pytest.mark.parametrize("compacts", [False, True])
def test_unversioned_upsert_replaces_streamed_bar(spark, store, compacts):
    streamed_df = table(
        spark, "price_feed", make_feed_rows(bars("A", [1, 1]), LAST_DAY, first_id=1)
    )
    refresh.merge_feed(store, streamed_df)
    store.prices.upsert(prices(spark, A=[2]))
    if compacts:
        store.prices.compact()
    assert read_close_prices(store.prices) == [1, 2]
    late_df = table(
        spark, "price_feed", make_feed_rows(bars("A", [3, 3]), days_ago(1), first_id=3)
    )
    refresh.merge_feed(store, late_df)
    assert read_close_prices(store.prices) == [1, 3]


def test_compacted_table_is_readable_after_catalog_entry_is_dropped(spark, store):
    store.prices.upsert(prices(spark, A=[1, 2], B=[3]))
    before_df = store.prices.read()
    for keyed_table in store.tables.values():
        keyed_table.compact()
    spark.sql(
        f"DROP TABLE {BucketSpec.recorded_in(store.prices.location / 'generation=1').table}"
    )
    assert_same_rows(store.prices.read(), before_df)
    assert store.metric_snapshots.read().isEmpty()


def test_small_upserts_do_not_trigger_large_table_rewrite(spark, tmp_path, sample_dir):
    keyed_table = KeyedTable(spark, str(tmp_path), PRICES)
    prices_df = read_table(spark, sample_dir, "prices")
    keyed_table.upsert(prices_df)
    (base_batch,) = keyed_table.live_batches()
    days = weekdays(150)
    for i in range(200):
        bar_df = table(spark, "prices", bars("NEW", [i], days=[days[i % 150]]))
        keyed_table.upsert(bar_df, keys_are_distinct=True)
        assert len(keyed_table.live_batches()) <= keyed_table.max_batches + 1
    assert keyed_table.live_batches()[0].path == base_batch.path
    assert len(keyed_table.superseded_folders()) > 180
    new_closes = column(keyed_table.read().filter("ticker = 'NEW'"), "close_price")
    assert new_closes == [*range(150, 200), *range(50, 150)]

    keyed_table.max_batches = 1
    for _ in range(2):
        keyed_table.upsert(prices_df)
    assert f"{tmp_path}/prices/generation=0" in keyed_table.superseded_folders()


def test_batch_merge_does_not_restore_row_replaced_by_unversioned_upsert(
    spark, store, sample_dir
):
    def make_feed_df(close, age_days):
        return table(
            spark,
            "price_feed",
            make_feed_rows(bars("NEW", [close]), days_ago(age_days), -age_days),
        )

    refresh.merge_feed(
        store,
        read_table(spark, sample_dir, "price_feed").union(make_feed_df(1, age_days=1)),
    )
    store.prices.max_batches = 1
    store.prices.upsert(prices(spark, NEW=[2]))
    refresh.merge_feed(store, make_feed_df(3, age_days=5))
    assert [batch.name for batch in store.prices.live_batches()] == [
        "batch=0",
        "batch=3",
    ]
    assert column(store.prices.read().filter("ticker = 'NEW'"), "close_price") == [3]


def test_late_streamed_row_does_not_overwrite_refreshed_price(spark, store):
    evening_df, morning_df = (
        table(
            spark,
            "price_feed",
            make_feed_rows(bars("A", [close]), datetime(2025, 6, 30, hour), first_id),
        )
        for close, hour, first_id in [(20, 17, 1), (10, 11, 2)]
    )
    refresh.refresh_prices(store, evening_df, evening_df, datetime(2025, 6, 30, 18))
    refresh.merge_feed(store, morning_df)
    assert read_close_prices(store.prices) == [20]


def test_bulk_load_rejects_null_keys(spark, store):
    with pytest.raises(PySparkException, match="null key"):
        store.load(prices=table(spark, "prices", bars("A", [1]) + bars(None, [2])))
    assert store.prices.read().isEmpty()


@pytest.mark.parametrize(
    ("rows", "now", "is_fresh"),
    [
        (200, datetime(2024, 1, 10), True),
        (200, datetime(2024, 1, 10, 0, 0, 1), False),
        (199, datetime(2024, 1, 6), False),
        (0, datetime(2024, 1, 6), False),
    ],
)
def test_freshness_is_measured_from_midnight(spark, rows, now, is_fresh):
    stored_df = table(
        spark, "prices", bars("A", [None] * rows, days=weekdays(rows, date(2024, 1, 5)))
    )
    requested_df = table(spark, "watchlists", [(1, "A")])
    assert price_freshness(requested_df, stored_df, now).head().is_fresh is is_fresh


def test_refresh_upserts_only_stale_requested_tickers(spark, store):
    stored_rows = (
        bars("FRESH", [1, 1, 1]) + bars("SHORT", [1, 1]) + bars("UNASKED", [1])
    )
    store.prices.upsert(table(spark, "prices", stored_rows))
    provider_rows = [
        row
        for ticker in ("FRESH", "SHORT", "NEW", "UNASKED")
        for row in bars(ticker, [2])
    ]
    refreshed_df = refresh.refresh_prices(
        store,
        table(spark, "price_feed", make_feed_rows(provider_rows, LAST_DAY, 1)),
        table(
            spark,
            "watchlists",
            [(1, "FRESH"), (1, "SHORT"), (1, "NEW"), (1, "UNKNOWN")],
        ),
        datetime(2025, 6, 30, 18),
        rule=FreshnessRule(min_rows=3),
    )
    assert_same_rows(
        refreshed_df.select("ticker", "source", "close_price"),
        [("FRESH", "store", 1.0)] * 3
        + [("SHORT", "provider", 2.0), ("NEW", "provider", 2.0)],
    )
    unchanged_rows = [row for row in stored_rows if row[:2] != ("SHORT", LAST_DAY)]
    expected = unchanged_rows + bars("SHORT", [2]) + bars("NEW", [2])
    assert_same_rows(store.prices.read(), expected)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_feed_round_trips_in_every_file_format(spark, tmp_path, file_format):
    feed_df = table(
        spark, "price_feed", make_feed_rows(bars("A,B", [1.5, None]), LAST_DAY, 2**40)
    )
    feed_df.write.format(file_format).option("header", True).save(f"{tmp_path}/feed")
    assert_same_rows(
        read_files(spark, f"{tmp_path}/feed", "price_feed", file_format), feed_df
    )


def test_parse_lines_assigns_expected_status_or_rejection_reason(spark):
    lines = [(1, line_no, text) for line_no, (text, _) in enumerate(EXPORT_LINES)]
    parsed = collect_by_key(
        export_files.parse_lines(table(spark, "price_file_lines", lines)), "line_no"
    )
    statuses = [
        parsed[line_no].reason or parsed[line_no].status
        for line_no in range(len(lines))
    ]
    assert statuses == [status for _, status in EXPORT_LINES]
    assert parsed[2][-7:] == ("AAA", date(2025, 1, 3), 1.0, 0.5, -100.0, 0.01, 7)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [line for line, _ in EXPORT_LINES] + [
        f"line {line_no}" for line_no in range(2000)
    ]
    (tmp_path / "2025 export-42.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "export-43.csv.gz").write_bytes(gzip.compress(b"one\n\nthree\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    text_df = export_files.read_export_text(session, str(tmp_path))
    assert text_df.select("split_start").distinct().count() > 5
    expected = [(42, line_no, line) for line_no, line in enumerate(lines, start=1)]
    expected += [(43, 1, "one"), (43, 2, ""), (43, 3, "three")]
    assert_same_rows(export_files.number_lines(text_df), expected)


def test_export_without_file_id_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("hello")
    with pytest.raises(PySparkException, match="no file id"):
        export_files.number_lines(
            export_files.read_export_text(spark, str(tmp_path))
        ).collect()


def test_export_loading_is_idempotent_and_order_independent(spark, tmp_path):
    (tmp_path / "export-1.csv").write_text(
        "A,2025-01-02,1,1,1,1,1\nA,2025-01-03,1,1,1,1,1\n"
    )
    # The last line is deliberately truncated.
    (tmp_path / "export-2.csv").write_text(
        "Ticker\nA,2025-01-03,2,2,2,2,2\nA,2025-01-02,2\n"
    )
    loader = ExportLoader(spark, f"{tmp_path}/tables")
    for file_id in (2, 2, 1):
        loader.load_folder(f"{tmp_path}/export-{file_id}.csv")
    assert read_close_prices(loader.prices) == [1, 2]
    assert_same_rows(
        loader.quarantine.read(), [(2, 3, "field_count", "A,2025-01-02,2")]
    )
    counts_df = loader.load_log.read().drop("first_date", "last_date")
    assert_same_rows(counts_df, [(1, 2, 0, 2, 0), (2, 3, 1, 1, 1)])
