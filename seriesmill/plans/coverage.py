"""Profile the completeness of the bar table and select tickers with sufficient coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.text import series_from_filename
from seriesmill.functions.times import DAY, MINUTE, second_of_day, to_seconds
from seriesmill.operators import profiling
from seriesmill.operators.filters import (
    filter_by_coverage,
    filter_by_null_ratio,
    filter_universe,
    find_missing_series,
)
from seriesmill.plans.bars import session_bars, ticker_bars
from seriesmill.runtime import materialize, scratch_path
from seriesmill.sources.bars import VALUE_COLUMNS
from seriesmill.sources.lookups import write_lookup
from seriesmill.sources.tables import read_table

TOP_TICKERS = 50
MIN_COVERAGE = 0.7


def _closes_per_ticker(bars: DataFrame) -> DataFrame:
    return profiling.count_by_series(bars, "ticker", "close_px", "n_closes")


def profile_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Profile session bars: null and non-null counts per column, and distinct tickers, dates and times of day."""
    calendar_columns = (
        F.to_date("ts").alias("date"),
        second_of_day("ts").alias("time_of_day"),
    )
    bars = session_bars(spark, tables).select(
        "ticker", "ts", *VALUE_COLUMNS, *calendar_columns
    )
    return profiling.profile_table(bars, distinct=("ticker", "date", "time_of_day"))


def bar_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count non-null closes per calendar day, including empty days to expose gaps in the download."""
    return profiling.count_by_day(session_bars(spark, tables), "close_px", "n_closes")


def bar_counts_by_weekday_and_time(spark: SparkSession, tables: str) -> DataFrame:
    """Count non-null closes by day of week and by time of day."""
    return profiling.count_by_weekday_and_time(
        session_bars(spark, tables), "close_px", "n_closes"
    )


def top_covered_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 50 tickers with the most non-null closes."""
    return profiling.top_series(
        _closes_per_ticker(session_bars(spark, tables)),
        "ticker",
        "n_closes",
        TOP_TICKERS,
    )


def coverage_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 10-bin histograms of close counts for all tickers and for large-cap tickers."""
    counts = _closes_per_ticker(session_bars(spark, tables))
    enriched_df = counts.join(read_table(spark, tables, "listings"), "ticker", "left")
    scoped_df = profiling.tag_scopes(
        enriched_df, {"all": F.lit(True), "large_cap": F.col("large_cap")}
    )
    return profiling.histogram(scoped_df, "scope", "n_closes", 10, "n_tickers")


def sector_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sector distribution of downloaded tickers and of their top-coverage and large-cap subsets."""
    tickers = read_table(spark, tables, "bar_files").select(
        series_from_filename("file_name").alias("ticker")
    )
    enriched_df = tickers.join(read_table(spark, tables, "listings"), "ticker", "left")
    ranked_df = enriched_df.join(top_covered_tickers(spark, tables), "ticker", "left")
    scopes = {
        "downloaded": F.lit(True),
        f"top{TOP_TICKERS}": F.isnotnull("rank"),
        "large_cap": F.col("large_cap"),
    }
    return profiling.category_percentages(
        profiling.tag_scopes(ranked_df, scopes), "scope", "sector", "n_tickers"
    )


def missing_downloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the requested tickers that have no bars."""
    return find_missing_series(
        read_table(spark, tables, "listings"),
        read_table(spark, tables, "minute_bars"),
        "ticker",
    )


def dense_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """Return tickers suitable for imputation: those missing a close in under 30% of all trading hours."""
    hourly_df = ticker_bars(session_bars(spark, tables), {"close_px": "max"})
    return filter_by_null_ratio(hourly_df, "ticker", "close_px").withColumnRenamed(
        "n_times", "n_hours"
    )


def approx_ticker_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count closes per ticker, with HLL estimates of distinct minutes and days that duplicates do not inflate."""

    def approx_distinct_periods(period_seconds: int) -> Column:
        sketch = F.hll_sketch_agg(F.floor(to_seconds("ts") / period_seconds))
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    closes = session_bars(spark, tables).filter("close_px is not null")
    return closes.groupBy("ticker").agg(
        F.count("*").alias("n_closes"),
        approx_distinct_periods(MINUTE).alias("approx_minutes"),
        approx_distinct_periods(DAY).alias("approx_days"),
    )


def store_universe(
    bars: DataFrame,
    candidates: DataFrame,
    output: str,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Filter candidates by close count relative to the top candidate and write the ``output/universe`` lookup."""
    counts = materialize(
        filter_universe(_closes_per_ticker(bars), "ticker", candidates)
    )
    universe = filter_by_coverage(counts, "n_closes", min_coverage)
    write_lookup(universe, "ticker", "coverage", f"{output}/universe")
    return universe


def select_ticker_universe(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select large-cap tickers with sufficient coverage as the ticker universe."""
    candidates = read_table(spark, tables, "listings").filter("large_cap")
    return store_universe(
        session_bars(spark, tables),
        candidates,
        output or scratch_path(spark, "universe"),
    )
