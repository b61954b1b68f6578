"""Tests that run jobs on small datasets and compare against hand-computed results."""

from datetime import date, datetime

import pytest

from seriesmill.plans import coverage
from seriesmill.sources.tables import EMBEDDING_WIDTH, SCHEMAS
from tests.odd_tables import write_rows

# Ticker, day in October 2023, hour, minute and close. The 2nd is a Monday; the last two rows are outside trading hours.
BARS = [
    ("A", 2, 18, 0, 1.0),
    ("A", 2, 18, 0, 1.0),
    ("A", 2, 19, 5, 2.0),
    ("A", 4, 18, 0, 3.0),
    ("A", 4, 20, 0, None),
    ("B", 2, 18, 0, None),
    ("B", 4, 20, 0, 5.0),
    ("B", 4, 9, 0, 6.0),
    ("C", 7, 18, 0, 7.0),
]
LEVELS = [3, 1, 4, 1, 0]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    tables = {
        "minute_bars": [
            (bar_id, ticker, datetime(2023, 10, *ts_parts), 1.0, 1.0, 1.0, close, 10)
            for bar_id, (ticker, *ts_parts, close) in enumerate(BARS)
        ],
        "listings": [
            ("A", "Banks", True),
            ("B", "Chips", False),
            ("C", "Banks", False),
            ("D", None, True),
        ],
        "step_embeddings": [
            ("A", datetime(2023, 10, 2, hour), [level, -level] * (EMBEDDING_WIDTH // 2))
            for hour, level in enumerate(LEVELS)
        ],
        "bar_files": [(f"{ticker}.csv", "") for ticker in "ABCE"],
        "station_readings": [
            (1, datetime(2021, 1, 1 + n // 24, n % 24), n, -n, None, 0.5)
            for n in range(125)
        ],
    }
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_rows(tables_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return lambda job: sorted(
        map(tuple, job(spark, str(tables_dir)).collect()), key=str
    )


COVERAGE = {
    coverage.profile_bars: [
        ("ticker", 7, 0, 2),
        *(
            (name, 7, 0, None)
            for name in ("ts", "open_px", "high_px", "low_px", "volume")
        ),
        ("close_px", 5, 2, None),
        ("date", 7, 0, 2),
        ("time_of_day", 7, 0, 3),
    ],
    coverage.bar_counts_by_day: [
        (date(2023, 10, 2), 3),
        (date(2023, 10, 3), 0),
        (date(2023, 10, 4), 2),
    ],
    coverage.bar_counts_by_weekday_and_time: [
        ("weekday", "Monday", 3),
        ("weekday", "Wednesday", 2),
        ("time", "18:00:00", 3),
        ("time", "19:05:00", 1),
        ("time", "20:00:00", 1),
    ],
    coverage.top_covered_tickers: [(1, "A", 4), (2, "B", 1)],
    coverage.sector_shares: [
        ("downloaded", "Banks", 2, 50.0),
        ("downloaded", "Chips", 1, 25.0),
        ("downloaded", None, 1, 25.0),
        ("top50", "Banks", 1, 50.0),
        ("top50", "Chips", 1, 50.0),
        ("large_cap", "Banks", 1, 100.0),
    ],
    coverage.missing_downloads: [("D", None, True)],
    coverage.dense_tickers: [("A", 4, 1, 0.25)],
}


@pytest.mark.parametrize("job", COVERAGE)
def test_coverage_reports(rows_of, job):
    assert rows_of(job) == sorted(COVERAGE[job], key=str)


def vector(*segment_extrema):
    """Return the concatenated max-pooled embeddings for segments with the given (max, min) levels."""
    return [
        value
        for high, low in segment_extrema
        for value in [high, -low] * (EMBEDDING_WIDTH // 2)
    ]
