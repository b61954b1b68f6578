"""Read labelled metrics from four file families with different column names. Each series is one CSV with a header."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import parse_integer, parse_number
from seriesmill.functions.times import index_to_epoch
from seriesmill.operators.filters import keep_latest
from seriesmill.sources.files import Files


class Family(NamedTuple):
    """The path pattern and the timestamp and label column names of a file family."""

    pattern: str
    time: str
    label: str


# The four file families, keyed by family number.
FAMILIES = {
    1: Family(r"A1Benchmark/real_[^/]*\.csv", "timestamp", "is_anomaly"),
    2: Family(r"A2Benchmark/synthetic_[^/]*\.csv", "timestamp", "is_anomaly"),
    3: Family(r"A3Benchmark/A3Benchmark-TS[^/]*\.csv", "timestamps", "anomaly"),
    4: Family(r"A4Benchmark/A4Benchmark-TS[^/]*\.csv", "timestamps", "anomaly"),
}
# Family 1 uses hour indices instead of timestamps; this is hour 0 in Unix seconds.
FIRST_FAMILY_ORIGIN = 1483225200


def _parse_header_layout(header: Column) -> Column:
    """Return a struct of the file's family and the 1-based positions of its time, value and label columns."""
    family = F.coalesce(
        *(
            F.when(F.col("path").rlike(rf"\A{f.pattern}\z"), number)
            for number, f in FAMILIES.items()
        )
    )
    names = {
        "time": F.element_at(F.lit([f.time for f in FAMILIES.values()]), family),
        "value": F.lit("value"),
        "label": F.element_at(F.lit([f.label for f in FAMILIES.values()]), family),
    }
    positions = {
        field: F.nullifzero(F.array_position(F.split(header, ","), name))
        for field, name in names.items()
    }
    return F.struct(
        family.alias("family"),
        *(pos.cast("int").alias(field) for field, pos in positions.items()),
    )


def read_family_files(files: Files, expected_files: int | None = None) -> DataFrame:
    """Read one row per file (``series_id``) and ``epoch_s``, with its ``family``, ``reading`` and ``is_anomaly``.

    Files that match no family are skipped, as are lines without an integer timestamp or a 0/1 label. Duplicate
    timestamps keep the last line. Raises ``ValueError`` if ``expected_files`` is set and the match count differs.
    """
    files = files.matching("|".join(family.pattern for family in FAMILIES.values()))
    if (
        expected_files is not None
        and (n_files := files.paths().count()) != expected_files
    ):
        raise ValueError(f"Expected {expected_files} metric files but found {n_files}.")
    lines = files.lines(_parse_header_layout).withColumn("cells", F.split("line", ","))
    raw_points = lines.selectExpr(
        "path as series_id",
        "header.family",
        "line_no",
        *(
            f"try_element_at(cells, header.{field}) as {field}"
            for field in ("time", "value", "label")
        ),
    )
    time = parse_integer(F.col("time"))
    points = raw_points.filter("label in ('0', '1')").select(
        "series_id",
        "family",
        F.when(F.expr("family = 1"), index_to_epoch(time, FIRST_FAMILY_ORIGIN))
        .otherwise(time)
        .alias("epoch_s"),
        parse_number(F.col("value")).alias("reading"),
        F.expr("try_cast(label as int) as is_anomaly"),
        "line_no",
    )
    valid_points = points.filter("epoch_s is not null")
    return keep_latest(
        valid_points, ["series_id", "family", "epoch_s"], "line_no"
    ).drop("line_no")
