"""Downloads of one headerless file per ticker, with lines ``yyyyMMdd,HHmmss,open,high,low,close,volume``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import (
    INTEGER_PATTERN,
    number_pattern,
    series_from_filename,
)
from seriesmill.functions.times import parse_bar_timestamp
from seriesmill.runtime import materialize, save
from seriesmill.sources.files import Files
from seriesmill.sources.tables import BAR_VALUES

BAR_SCHEMA = f"ticker string, ts timestamp_ntz, {BAR_VALUES}"
PRICES = ("open_px", "high_px", "low_px", "close_px")
VALUE_COLUMNS = (*PRICES, "volume")

# Name, type and validation regex of each field. Quoting is not supported and whitespace is not trimmed.
LINE_SCHEMA = (
    ("date", "string", r"\d{8}"),
    ("time", "string", r"\d{6}"),
    *((price, "double", f"(?:{number_pattern()})?") for price in PRICES),
    ("volume", "bigint", INTEGER_PATTERN),
)


def _parse_lines(files: Files) -> DataFrame:
    fields = [
        f"try_cast(get(fields, {i}) as {dtype}) as {name}"
        for i, (name, dtype, _) in enumerate(LINE_SCHEMA)
    ]
    typed_df = (
        files.lines()
        .withColumn("fields", F.split("line", ","))
        .selectExpr("path", "line_no", "line", *fields)
    )
    is_well_formed = F.col("line").rlike(
        r"\A" + ",".join(pattern for *_, pattern in LINE_SCHEMA) + r"\z"
    )
    is_finite_sql = (
        f"greatest(0, {', '.join(f'abs({price})' for price in PRICES)}) < double('inf')"
    )
    is_valid = is_well_formed & F.expr(
        f"ts is not null and volume is not null and {is_finite_sql}"
    )
    timestamped_df = typed_df.withColumn(
        "ts", parse_bar_timestamp(F.col("date"), F.col("time"))
    )
    return timestamped_df.select(
        "path", "line_no", "ts", *VALUE_COLUMNS, is_valid.alias("valid")
    )


def _audit(files: Files, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("path").agg(
        F.expr("count(*) as n_lines"), F.expr("count_if(not valid) as n_bad")
    )
    status_expr = "case when n_lines = 0 then 'empty' when n_bad > 0 then 'malformed' else 'ok' end as status"
    file_stats = (
        files.paths().join(counts, "path", "left").fillna(0, ["n_lines", "n_bad"])
    )
    return file_stats.selectExpr("path as file_name", status_expr, "n_lines", "n_bad")


def audit_files(files: Files) -> DataFrame:
    """Return the total and invalid line counts and ``status`` (ok, empty or malformed) for each ``file_name``."""
    return _audit(files, _parse_lines(files))


def read_bar_files(files: Files, audit_path: str) -> DataFrame:
    """Read one bar per line, with its ``line_no``, from files that pass the audit. The ticker is the file name.

    The audit is written to ``audit_path``. Each line is parsed only once.
    """
    lines = materialize(_parse_lines(files))
    valid_paths = (
        save(_audit(files, lines), audit_path)
        .filter("status = 'ok'")
        .selectExpr("file_name as path")
    )
    valid_lines = lines.join(valid_paths, "path", "left_semi")
    return valid_lines.select(
        series_from_filename("path").alias("ticker"), "ts", *VALUE_COLUMNS, "line_no"
    )
