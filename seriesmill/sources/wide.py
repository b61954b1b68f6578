"""Read and write delimited files with varying headers. Column names become values, preserving spelling and case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import (
    csv_field,
    parse_number,
    series_from_filename,
    unquote,
)
from seriesmill.runtime import overwrite_writer, repartition_by_size
from seriesmill.sources.files import Files
from seriesmill.sources.filesystem import Folder

CSV_FILE = r"[^/]+\.csv"
# Names and types of the columns after the timestamp in a stacked file. They may appear in any order.
STACKED_SCHEMA = {"item_id": "string", "target": "float"}

_CELLS_PER_FILE = 4_000_000


def _parse_series_names(header: Column) -> Column:
    return F.regexp_extract_all(header, F.lit(",([^,]*)"))


def _unpivot(lines: DataFrame, separator: str) -> DataFrame:
    """Unpivot to one row per line and header column, with ``ts``, the column name (``series``) and its value (``cell``)."""
    split_lines = lines.select(
        "path", "header", F.split("line", separator).alias("cells")
    )
    timestamped = split_lines.withColumn(
        "ts", F.expr("""try_cast(trim(both '"' from cells[0]) as timestamp_ntz)""")
    )
    exploded = timestamped.select(
        "path", "ts", "cells", F.posexplode_outer("header").alias("place", "series")
    )
    return exploded.selectExpr(
        "path", "series", "ts", "get(cells, place + 1) as cell"
    ).filter("ts is not null")


def read_wide_files(files: Files) -> DataFrame:
    """Read unquoted wide-format ``NAME.csv`` files as ``dataset``, ``series``, ``ts`` and ``reading``.

    Each file has a timestamp column followed by one column per series.
    """
    cells = _unpivot(files.matching(CSV_FILE).lines(_parse_series_names), ",").filter(
        "series is not null"
    )
    reading = F.expr("nanvl(try_cast(cell as double), null) as reading")
    return cells.select(
        series_from_filename("path").alias("dataset"), "series", "ts", reading
    )


def read_meter_files(files: Files) -> DataFrame:
    """Read semicolon-delimited exports with quoted headers and decimal commas as ``meter``, ``ts`` and ``usage``.

    Non-numeric cells yield a null usage. If a file's header lists no meters, its lines yield a null meter.
    """

    def parse_meter_names(header: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(header, F.lit(r';("[^"]*"(?=;|\z)|[^;]*)')), unquote
        )

    cells = _unpivot(files.lines(parse_meter_names), ";")
    return cells.select(
        F.col("series").alias("meter"),
        "ts",
        parse_number(F.col("cell"), ",").alias("usage"),
    )


def read_stacked_files(files: Files) -> DataFrame:
    """Read unquoted long-format ``NAME.csv`` files as ``dataset``, ``ts``, ``item_id``, ``target`` and ``line_no``."""

    def find_column_positions(header: Column) -> Column:
        positions = {
            name: F.nullifzero(F.array_position(_parse_series_names(header), name))
            for name in STACKED_SCHEMA
        }
        return F.struct(
            *(position.cast("int").alias(name) for name, position in positions.items())
        )

    lines = (
        files.matching(CSV_FILE)
        .lines(find_column_positions)
        .withColumn("cells", F.split("line", ","))
    )
    field_exprs = (
        f"try_cast(get(cells, header.{name}) as {dtype}) as {name}"
        for name, dtype in STACKED_SCHEMA.items()
    )
    ts = F.expr("try_cast(cells[0] as timestamp_ntz) as ts")
    parsed = lines.select(
        series_from_filename("path").alias("dataset"),
        ts,
        *map(F.expr, field_exprs),
        "line_no",
    )
    return parsed.filter("ts is not null and item_id is not null").withColumn(
        "target", F.expr("nanvl(target, null)")
    )


def write_wide_files(
    series_names: DataFrame, sections: DataFrame, panel_col: str, output_dir: str
) -> None:
    """Write ``cross_sections`` to one ``PANEL.csv`` directory per panel, as time-ordered CSV part files with headers."""

    def format_csv_line(first_field: Column, other_fields: Column) -> Column:
        return F.concat_ws(",", first_field, F.array_join(other_fields, ",", "")).alias(
            "text"
        )

    parts = sections.withColumn(
        "part", F.expr(f"pos div greatest({_CELLS_PER_FILE} div size(`values`), 1)")
    )
    rows = parts.select(
        panel_col,
        "part",
        "pos",
        format_csv_line(
            F.col("ts").cast("string"), F.col("values").cast("array<string>")
        ),
    )
    panel_headers = series_names.select(
        panel_col, format_csv_line(F.lit("ts"), F.transform("names", csv_field))
    )
    part_headers = (
        parts.select(panel_col, "part")
        .distinct()
        .join(panel_headers, panel_col)
        .withColumn("pos", F.lit(-1))
    )
    sorted_lines = (
        repartition_by_size(rows.unionByName(part_headers), panel_col, "part")
        .sortWithinPartitions(panel_col, "part", "pos")
        .drop("pos")
    )
    overwrite_writer(sorted_lines).partitionBy(panel_col, "part").text(output_dir)

    output_folder = Folder(sections.sparkSession, output_dir)
    for panel in output_folder.partitions(".", panel_col):
        output_folder.make(f"{panel}.csv")
        for part in map(int, output_folder.partitions(f"{panel_col}={panel}", "part")):
            partition_dir = f"{panel_col}={panel}/part={part}"
            (file_name,) = output_folder.names(partition_dir)
            output_folder.rename(
                f"{partition_dir}/{file_name}", f"{panel}.csv/part-{part:05}.csv"
            )
