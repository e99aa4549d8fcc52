"""Synthetic input tables covering invalid and edge-case rows."""

from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support import (
    LAST_DAY,
    bars,
    days_ago,
    make_feed_rows,
    random_walk,
    weekdays,
    write_tables,
)

# Tickers differing only in case, whitespace or Unicode form, plus two that UTF-16 would misorder.
CONFUSABLE_TICKERS = ("walk", " WALK", "", "café", "café", "Ａ", "\U0001f4c8")

# (CSV line, expected parse status) pairs. Many lines are deliberately malformed.
EXPORT_LINES = [
    ("Ticker,Date,Open,High,Low,Close,Volume", "skipped"),
    ("AAA,2025-01-02,1,2,0.5,1.5,100", "good"),
    (" AAA , 2025-01-03T23:00:00-08:00 , +1. , .5 , -1e2 , 1E-2 , +007 \r", "good"),
    ("AAA,2025-01-06,,NaN,,NaN,", "good"),
    ("aaa,2024-02-29junk,1,1,1,1,-9223372036854775808", "good"),
    ("AAA,2025-01-02,1,2,0.5,1.75,100", "good"),
    ("B\rB,2025-01-02,1,1,1,1,NaN", "good"),
    ("", "skipped"),
    (" \r", "skipped"),
    (" Ticker ", "skipped"),
    ("\t", "field_count"),
    (",", "field_count"),
    ("AAA,2025-01-02,1,2", "field_count"),
    ("AAA,2025-01-02,1,1,1,1,1,", "field_count"),
    ("<html>" + "busy, " * 4000 + "</html>", "field_count"),
    (" ,2025-13-02,x,1,1,1,1", "ticker"),
    ("AAA,2025-02-29,x,1,1,1,1", "date"),
    ("AAA,2025-1-02,1,1,1,1,1", "date"),
    ("AAA,0000-01-01,1,1,1,1,1", "date"),
    ("ticker,Date,Open,High,Low,Close,Volume", "date"),
    ("AAA,2025-01-02,1e999,1,1,1,x", "price"),
    ("AAA,2025-01-02,1,nan,1,1,1", "price"),
    ("AAA,2025-01-02,1,1,Infinity,1,1", "price"),
    ("AAA,2025-01-02,1,1,1,1d,1", "price"),
    ("AAA,2025-01-02,1,1,1,１,1", "price"),
    ("AAA,2025-01-02,1,1,1,.,1", "price"),
    ("AAA,2025-01-02,1,1,1,1\t,1", "price"),
    ("AAA,2025-01-02,1,1,1,1,1.0", "volume"),
    ("AAA,2025-01-02,1,1,1,1,9223372036854775808", "volume"),
]


def write_edge_case_tables(data_dir):
    histories = _make_price_histories()
    write_tables(
        data_dir,
        prices=[row for rows in histories.values() for row in rows],
        price_feed=_make_feed_rows(histories),
        price_file_lines=_make_export_lines(),
        watchlists=_make_watchlist_rows(histories),
        start_dates=[
            ("WALK", date(2024, 6, 1)),
            ("FLAT", None),
            ("ZERO", days_ago(60)),
            ("NEGATIVE", date(2000, 1, 1)),
            ("HOLES", date(2030, 1, 1)),
            ("NOBODY", LAST_DAY),
        ],
        imported_signals=_make_prediction_rows(histories),
        metric_snapshots=_make_snapshot_rows(),
        backtest_results=_make_backtest_result_rows(),
    )


def _replace_at(values, replacements):
    return [replacements.get(index, value) for index, value in enumerate(values)]


def _make_price_histories():
    walk_closes = random_walk(800, seed=1)
    calendar_days = [days_ago(offset) for offset in range(1399, -1, -3)]
    dirty_bars = bars(
        "HOLES",
        _replace_at(random_walk(760, 5), {0: None, 300: nan, 301: inf, 759: -inf}),
    )
    dirty_bars[400] = (*dirty_bars[400][:2], None, *dirty_bars[400][3:])
    dirty_bars[410] = (*dirty_bars[410][:3], nan, *dirty_bars[410][4:])
    halted_bars = bars("HALTED", random_walk(600, 6))
    volumes = _replace_at(
        [10**10 + n * n % 89 for n in range(300)], {220: 0, 230: None, 240: -5}
    )
    histories = [
        bars(
            "BENCH",
            _replace_at(random_walk(850, 0), {500: None}),
            days=weekdays(850, days_ago(5)),
        ),
        bars("WALK", walk_closes),
        bars(
            "TWIN",
            (np.array(walk_closes) * random_walk(800, 2, step=0.002, start=3)).tolist(),
        ),
        bars("FLAT", [19.99] * 720, [500] * 720),
        bars("STEADY", [1.01**day for day in range(300)]),
        bars("FROZE", random_walk(300, 3) + [42.0] * 320),
        bars("ZERO", _replace_at(random_walk(560, 4), {250: 0.0})),
        bars("FROM_ZERO", [0.0, 0.0, 5.0, 0.0, 6.0, 7.0]),
        bars("NEGATIVE", _replace_at(random_walk(300, 7), {1: -3.0, 260: -50.0})),
        bars(
            "COLLAPSE", random_walk(220, 8, start=1e9) + random_walk(300, 9, start=1e-3)
        ),
        bars("ODD_VOLUME", random_walk(300, 10), volumes),
        bars("NO_VOLUME", random_walk(260, 11), [None] * 260),
        bars("NO_CLOSE", [None] * 210),
        bars("WEEKENDS", random_walk(len(calendar_days), 12), days=calendar_days),
        bars("ENDED", random_walk(260, 13), days=weekdays(260, date(2020, 7, 3))),
        dirty_bars,
        halted_bars[:300] + halted_bars[340:],
        *(
            bars(f"N{size}", random_walk(size, size))
            for size in (1, 2, 199, 200, 201, 700, 701)
        ),
        *(
            bars(ticker, random_walk(260, 20 + index))
            for index, ticker in enumerate(CONFUSABLE_TICKERS)
        ),
    ]
    return {rows[0][0]: rows for rows in histories}


def _make_feed_rows(histories):
    new_ticker_bars = bars("NEW", random_walk(730, 30))
    corrected_bars = [("NEW", new_ticker_bars[-3][1], 9.0, 8.0, 10.0, 90.0, 0)]
    invalid_price_bars = [("NEW", new_ticker_bars[-2][1], nan, inf, None, nan, None)]
    null_key_bars = [
        (None, LAST_DAY, 1.0, 1.0, 1.0, -1.0, -1),
        ("NEW", None, 1.0, 1.0, 1.0, 0.0, 1),
    ]
    batches = [
        (bars("GONE", [5, 6]), LAST_DAY - timedelta(days=40)),
        (histories["BENCH"], days_ago(3)),
        (new_ticker_bars, days_ago(1)),
        (histories["ENDED"], days_ago(90)),
        (histories["FLAT"][-201:] + histories[""][-200:], days_ago(2)),
        (bars("WALK", [row[5] / 2 for row in histories["WALK"][-300:]]), LAST_DAY),
        (
            new_ticker_bars[-5:] + corrected_bars + invalid_price_bars + null_key_bars,
            LAST_DAY,
        ),
        (bars("GONE", [None, inf]) + bars("BENCH", [130, 131, 129]), LAST_DAY),
        (bars("NEW", [1.0] * 10), days_ago(20)),
    ]
    rows = [
        row
        for index, (price_rows, fetched_at) in enumerate(batches)
        for row in make_feed_rows(price_rows, fetched_at, first_id=1000 * index)
    ]
    noon = datetime(2025, 6, 30, 12, 30)
    rows.append((9000, "BENCH", noon, 1.0, 1.0, 1.0, 1.0, 1, None, None, noon))
    rows.append(
        (
            9001,
            "ENDED",
            noon + timedelta(days=1),
            1.0,
            1.0,
            1.0,
            1.0,
            1,
            nan,
            -2.0,
            noon,
        )
    )
    return rows + rows[::7] + rows[-30:]


def _make_export_lines():
    lines = [
        (7, line_number, text)
        for line_number, (text, _) in enumerate(EXPORT_LINES, start=1)
    ]
    return lines + [
        (3, 1, "AAA,2025-01-02,9,9,9,9,9"),
        (10, 1, "AAA,2025-01-03,,,,,"),
        (11, 1, ""),
        (12, 1, "AAA,2025-01-06,oops,1,1,1,1"),
    ]


def _make_watchlist_rows(histories):
    watchlists = {
        1: [*histories, "NEW", "GONE"],
        2: ["WALK", "TWIN", "WALK", "BENCH", None, "UNKNOWN"],
        3: [None],
        4: ["N1", "NO_CLOSE"],
        5: ["N1", "FROM_ZERO"],
        6: ["FLAT"],
    }
    return [
        (list_id, ticker)
        for list_id, tickers in watchlists.items()
        for ticker in tickers
    ]


def _make_prediction_rows(histories):
    rng = np.random.default_rng(40)
    choices = [1, 1, 1, 0, 0, -1, None]
    rows = [
        (ticker, day, *(choices[index] for index in rng.integers(len(choices), size=2)))
        for name in (
            "BENCH",
            "WALK",
            "FLAT",
            "ZERO",
            "NEGATIVE",
            "HOLES",
            "ODD_VOLUME",
            "N199",
        )
        for ticker, day, *_ in histories[name][-420:]
        if rng.random() < 0.9
    ]
    rows += [("N201", day, 1, 0) for _, day, *_ in histories["N201"]]
    rows += [("TWIN", day, 0, None) for _, day, *_ in histories["TWIN"][-3:]]
    return rows + [("NOBODY", LAST_DAY, 1, 1), ("WALK", days_ago(1), 1, 1)]


def _make_snapshot_rows():
    return [
        ("WALK", date(2025, 5, 31), 1.0, 2.0, 3.0, -4.0),
        ("WALK", days_ago(7), 2.0, 2.0, nan, -4.0),
        ("WALK", LAST_DAY, 5.0, None, 1.0, -inf),
        ("N1", LAST_DAY, 1.0, 1.0, 1.0, 1.0),
        ("NO_CLOSE", LAST_DAY, 1.0, 1.0, 1.0, 1.0),
        ("walk", days_ago(400), None, None, None, None),
    ]


def _make_backtest_result_rows():
    start_date = date(2023, 1, 3)
    previous_run_date = days_ago(7)
    return [
        ("WALK", previous_run_date, "buy_and_hold", 9.0, 1.0, 555, start_date),
        ("WALK", previous_run_date, "retired", 9.5, 0.5, 555, start_date),
        ("WALK", LAST_DAY, "buy_and_hold", 1.8, 1.0, 556, start_date),
        ("WALK", LAST_DAY, "ma_crossover", 1.4, 0.8, 556, start_date),
        ("WALK", LAST_DAY, "random_forest", 1.6, 0.7, 554, start_date),
        ("WALK", LAST_DAY, "MA_Crossover ", nan, inf, None, None),
        ("N1", LAST_DAY, "buy_and_hold", 1.2, 1.0, 556, start_date),
        ("N1", LAST_DAY, "ma_crossover", 1.2, 0.6, None, start_date),
        ("N1", LAST_DAY, "random_forest", 1.5, 0.7, 556, None),
        ("OTHER", LAST_DAY, "ma_crossover", None, 0.5, 10, start_date),
        ("OTHER", LAST_DAY, "random_forest", inf, 0.5, 10, previous_run_date),
        ("OLD", previous_run_date, "buy_and_hold", 0.0, 1.0, 555, start_date),
        ("OLD", previous_run_date, "ma_crossover", 3.0, 0.1, 555, start_date),
    ]
