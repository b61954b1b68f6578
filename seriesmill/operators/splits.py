"""Split series into training, validation and test sets, and recombine the splits."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.times import timestamp_literal


@dataclass(frozen=True)
class DateBounds:
    """Half-open date ranges for training and testing.

    ``train_end`` and ``test_start`` default to each other. If neither is set, ``train_share`` of the days are used
    for training. ``train_start`` and ``test_end`` default to the full range of the data.
    """

    train_start: date | None = None
    train_end: date | None = None
    test_start: date | None = None
    test_end: date | None = None
    train_share: float = 0.75

    def resolve(self, df: DataFrame) -> DateBounds:
        """Fill in the missing bounds from the earliest and latest ``ts`` of ``df``."""
        split_date = self.train_end or self.test_start
        start, end = self.train_start, self.test_end
        if not (start and split_date and end):
            first_ts, last_ts = df.agg(F.min("ts"), F.max("ts")).first()
            if first_ts is None:
                return DateBounds(
                    date.min, date.min, date.min, date.min, self.train_share
                )
            first_ts = datetime.combine(start, time.min) if start else first_ts
            last_ts = (
                datetime.combine(end - timedelta(days=1), time.max) if end else last_ts
            )
            start = first_ts.date()
            end = last_ts.date() + timedelta(days=1)
            split_date = split_date or start + timedelta(
                days=round(self.train_share * ((last_ts - first_ts).days + 1))
            )
        return DateBounds(
            start,
            self.train_end or split_date,
            self.test_start or split_date,
            end,
            self.train_share,
        )


def split_by_dates(df: DataFrame, bounds: DateBounds) -> DataFrame:
    """Tag rows as ``train`` or ``test`` and drop those in neither range."""
    bounds = bounds.resolve(df)
    if bounds.test_start < bounds.train_end:
        raise ValueError(
            "The test range must not start before the training range ends."
        )
    ts = F.col("ts")
    in_train = (ts >= timestamp_literal(bounds.train_start)) & (
        ts < timestamp_literal(bounds.train_end)
    )
    in_test = (ts >= timestamp_literal(bounds.test_start)) & (
        ts < timestamp_literal(bounds.test_end)
    )
    return df.filter(in_train | in_test).withColumn(
        "split", F.when(in_train, "train").otherwise("test")
    )


def split_by_percent(
    df: DataFrame, length_col: str, train_percent: int = 60, valid_percent: int = 20
) -> DataFrame:
    """Split each series sequentially into ``train``, ``valid`` and ``test`` by percentage of its length."""
    train_end, valid_end = (
        f"`{length_col}` * {percent} div 100"
        for percent in (train_percent, train_percent + valid_percent)
    )
    split_sql = f"case when pos < {train_end} then 'train' when pos < {valid_end} then 'valid' else 'test' end"
    return df.withColumn("split", F.expr(split_sql))


def split_at_rows(
    df: DataFrame, train_end: int, valid_end: int, test_end: int
) -> DataFrame:
    """Split each series at fixed row positions and drop rows at or after ``test_end``."""
    split_sql = f"case when pos < {train_end} then 'train' when pos < {valid_end} then 'valid' else 'test' end"
    return df.filter(f"pos < {test_end}").withColumn("split", F.expr(split_sql))


def split_half(df: DataFrame, length_col: str) -> DataFrame:
    """Tag the first half of each series, rounded down, as ``train`` and the rest as ``test``."""
    return df.withColumn(
        "split", F.expr(f"if(pos < `{length_col}` div 2, 'train', 'test')")
    )


def union_parts(
    parts: Mapping[str | int, DataFrame], tag_col: str = "split"
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``tag_col``. A series can span several parts."""
    return reduce(
        DataFrame.unionByName,
        (part_df.withColumn(tag_col, F.lit(name)) for name, part_df in parts.items()),
    )


def part_series_key(key: str, part_col: str) -> Column:
    """Build a separate series key for each numbered part of a series, such as ``cpu_t1`` and ``cpu_t2``."""
    return F.expr(f"concat(`{key}`, '_t', string(`{part_col}`))")
