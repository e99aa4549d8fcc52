"""Tests that basis repair restores a known series from vintages with different adjustment bases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bars,
    column,
    make_feed_rows,
    random_walk,
    table,
    weekdays,
)
from tickerloom.operators.price_basis import corporate_actions, repair_price_basis
from tickerloom.operators.returns import daily_returns
from tickerloom.queries import prices as queries
from tickerloom.sources.schemas import BAR_COLUMNS
from tickerloom.sources.tables import read_table

DAYS = weekdays(100)
TRUE_PRICES = random_walk(100, seed=1)
VOLUME = 6000


def make_unadjusted_rows(start, stop, price=1.0, share_factor=1.0):
    """Return a slice of the true series on an older adjustment basis.

    Multiplying prices by `price` and volumes by `share_factor` restores the current basis.
    """
    closes = [close / price for close in TRUE_PRICES[start:stop]]
    return bars(
        "A", closes, [int(VOLUME / share_factor)] * len(closes), DAYS[start:stop]
    )


def make_feed_batch(rows, **events):
    return make_feed_rows(
        rows, rows[-1][1], first_id=1000 * DAYS.index(rows[-1][1]), **events
    )


def run_basis_repair(spark, stored_rows, feed_rows):
    return repair_price_basis(
        table(spark, "prices", stored_rows), table(spark, "price_feed", feed_rows)
    )


def assert_prices_restored(df):
    assert_same_rows(df.select(*BAR_COLUMNS), make_unadjusted_rows(0, 100))
    assert column(df, "daily_return")[1:] == pytest.approx(
        np.diff(TRUE_PRICES) / TRUE_PRICES[:-1]
    )


def test_infers_unannounced_split_from_overlap(spark):
    assert_prices_restored(
        run_basis_repair(
            spark,
            make_unadjusted_rows(0, 60, 0.25, 4),
            make_feed_batch(make_unadjusted_rows(40, 100)),
        )
    )


def test_applies_announced_corporate_actions_without_overlap(spark):
    feed_rows = make_feed_batch(
        make_unadjusted_rows(60, 100),
        splits={DAYS[70]: 0.1},
        dividends={DAYS[80]: TRUE_PRICES[80] / 49},
    )
    assert_prices_restored(
        run_basis_repair(spark, make_unadjusted_rows(0, 60, 10 * 0.98, 0.1), feed_rows)
    )


def test_ignores_dividend_when_overlapping_prices_are_unchanged(spark):
    feed_rows = make_feed_batch(
        make_unadjusted_rows(40, 100), dividends={DAYS[80]: 2.0}
    )
    assert_prices_restored(
        run_basis_repair(spark, make_unadjusted_rows(0, 60), feed_rows)
    )


def test_chains_inferred_and_announced_adjustment_factors(spark):
    feed_rows = [
        *make_feed_batch(make_unadjusted_rows(20, 50, 1 / 6, 6)),
        *make_feed_batch(
            make_unadjusted_rows(50, 75, 1 / 3, 3), splits={DAYS[55]: 2.0}
        ),
        *make_feed_batch(make_unadjusted_rows(65, 100), splits={DAYS[90]: 3.0}),
    ]
    assert_prices_restored(
        run_basis_repair(
            spark, make_unadjusted_rows(0, 30, 0.99 / 6, 6), feed_rows + feed_rows[::-3]
        )
    )


def test_corrections_are_not_treated_as_basis_change(spark):
    stored_rows = make_unadjusted_rows(0, 58) + make_unadjusted_rows(58, 60, price=1.04)
    repaired_df = run_basis_repair(
        spark, stored_rows, make_feed_batch(make_unadjusted_rows(55, 100))
    )
    assert_prices_restored(repaired_df)
    assert set(column(repaired_df, "price_factor")) == {1.0}


def test_adjusts_old_download_to_newer_stored_basis(spark):
    assert_prices_restored(
        run_basis_repair(
            spark,
            make_unadjusted_rows(30, 100),
            make_feed_batch(make_unadjusted_rows(0, 50, 0.5, 2)),
        )
    )


@pytest.mark.parametrize(("shared_days", "factor"), [(3, 0.25), (1, 0.25), (3, 0.98)])
def test_uses_short_overlap_when_ratios_are_consistent(spark, shared_days, factor):
    stored_rows = make_unadjusted_rows(0, 60, factor, round(1 / factor))
    repaired_df = run_basis_repair(
        spark, stored_rows, make_feed_batch(make_unadjusted_rows(60 - shared_days, 100))
    )
    assert_prices_restored(repaired_df)
    assert column(repaired_df, "rests_on")[::99] == ["overlap", "newest"]


def test_treats_small_difference_in_one_day_overlap_as_correction(spark):
    stored_rows = make_unadjusted_rows(0, 59) + make_unadjusted_rows(59, 60, price=1.04)
    assert_prices_restored(
        run_basis_repair(
            spark, stored_rows, make_feed_batch(make_unadjusted_rows(59, 100))
        )
    )


@pytest.mark.parametrize("feed_start", [40, 85])
def test_segments_mixed_basis_store_at_jump_matching_split(spark, feed_start):
    stored_rows = make_unadjusted_rows(0, 40, 0.25, 4) + make_unadjusted_rows(40, 100)
    feed_rows = make_feed_batch(
        make_unadjusted_rows(feed_start, 100), splits={DAYS[90]: 4.0}
    )
    assert_prices_restored(run_basis_repair(spark, stored_rows, feed_rows))


def test_preserves_real_price_crash(spark):
    stored_rows = make_unadjusted_rows(0, 40, 0.5) + make_unadjusted_rows(40, 100)
    repaired_df = run_basis_repair(
        spark,
        stored_rows,
        make_feed_batch(make_unadjusted_rows(85, 100), splits={DAYS[90]: 4.0}),
    )
    assert_same_rows(repaired_df.select(*BAR_COLUMNS), stored_rows)


def test_download_dates_identify_rows_missing_dividend_adjustment(spark):
    stored_df = table(
        spark,
        "prices",
        make_unadjusted_rows(0, 30, 0.98) + make_unadjusted_rows(30, 60),
    )
    feed_rows = make_feed_batch(
        make_unadjusted_rows(60, 100),
        dividends={DAYS[80]: TRUE_PRICES[80] / 49, DAYS[65]: 1.0},
    )
    download_dates = [DAYS[70]] * 10 + [None] + [DAYS[70]] * 19 + [DAYS[85]] * 30
    downloads_df = table(
        spark, "price_downloads", [("A", *dates) for dates in zip(DAYS, download_dates)]
    )
    assert_prices_restored(
        repair_price_basis(
            stored_df, table(spark, "price_feed", feed_rows), downloads_df
        )
    )


@pytest.mark.parametrize("is_dated", [False, True])
def test_upsert_does_not_degrade_basis_repair(spark, sample_dir, is_dated):
    feed_df, downloads_df = (
        read_table(spark, sample_dir, name)
        for name in ("price_feed", "price_downloads")
    )
    upserted_df = queries.upsert_prices(spark, sample_dir)
    unrepaired_jumps, baseline_jumps, repaired_jumps = (
        df.filter(F.abs("daily_return") > 0.4).count()
        for df in (
            daily_returns(upserted_df),
            queries.repair_price_basis(spark, sample_dir),
            repair_price_basis(
                upserted_df, feed_df, downloads_df if is_dated else None
            ),
        )
    )
    assert repaired_jumps <= baseline_jumps < unrepaired_jumps


def test_resolves_splits_and_dividends_independently(spark):
    last_day, previous_day = DAYS[-1], DAYS[-2]
    feed_rows = [
        *make_feed_rows(
            bars("A", [98]),
            DAYS[-1],
            1,
            splits={last_day: 2.0},
            dividends={last_day: 1.0},
        ),
        *make_feed_rows(bars("A", [98]), DAYS[-1], 2, dividends={last_day: 2.0}),
        *make_feed_rows(
            bars("A", [None, 98]), DAYS[-1], 3, dividends={previous_day: 0.5}
        ),
    ]
    expected = [("A", last_day, 2.0, 2.0, 0.49), ("A", previous_day, None, 0.5, None)]
    assert_same_rows(corporate_actions(table(spark, "price_feed", feed_rows)), expected)


def test_removes_spurious_jumps_from_sample_tables(spark, sample_dir):
    merged_df = daily_returns(queries.upsert_prices(spark, sample_dir))
    repaired_df = queries.repair_price_basis(spark, sample_dir)
    rebased_df = queries.price_restatements(spark, sample_dir).filter(
        "new_basis AND n_compared > 5"
    )
    is_jump = F.abs("daily_return") > 0.4
    assert not merged_df.join(rebased_df, "ticker").filter(is_jump).isEmpty()
    assert repaired_df.join(rebased_df, "ticker").filter(is_jump).isEmpty()
    assert (
        repaired_df.join(rebased_df, "ticker", "left_anti")
        .filter("abs(price_factor - 1) > 0.05")
        .isEmpty()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_repair_does_not_drop_or_duplicate_bars(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    merged_rows = daily_returns(queries.upsert_prices(spark, data_dir)).collect()
    repaired_rows = queries.repair_price_basis(spark, data_dir).collect()
    keys = {row[:2] for row in repaired_rows}
    assert len(keys) == len(repaired_rows)
    assert keys >= {row[:2] for row in merged_rows}
    assert all(row.price_factor > 0 for row in repaired_rows)
