"""Collections of raw files, stored in a directory or archived in a table with one row per file.

The format readers accept either. Both distribute lines across tasks, so a very large file does not cause a straggler.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from seriesmill.runtime import (
    join_summary,
    block_rows,
    materialize,
    ensure_min_parallelism,
    repartition_by_size,
)
from seriesmill.sources.filesystem import Folder
from seriesmill.sources.tables import read_table

HeaderParser = Callable[[Column], Column]


class Files(Protocol):
    """A collection of files identified by relative ``path``."""

    def matching(self, pattern: str) -> Files:
        """Return the files whose entire path matches a regular expression."""

    def paths(self) -> DataFrame:
        """Return one row per file, including empty files."""

    def contents(self) -> DataFrame:
        """Return each file's bytes in a ``content`` column."""

    def lines(self, header_parser: HeaderParser | None = None) -> DataFrame:
        """Return each non-empty ``line`` without its LF or CRLF, and a ``line_no`` that orders lines within a file.

        With ``header_parser``, each file's first line is parsed once and added to its remaining lines as ``header``.
        """


def _path_fullmatch(pattern: str) -> Column:
    return F.col("path").rlike(rf"(?s)\A(?:{pattern})\z")


@dataclass(frozen=True)
class TableFiles:
    """Files stored in a two-column table: the path, followed by the text or binary content."""

    table: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, name: str) -> TableFiles:
        """Load the files from one of the standard tables."""
        return cls(read_table(spark, tables_dir, name))

    def _files(self) -> DataFrame:
        return self.table.toDF("path", "content")

    def within(self, folder: str) -> TableFiles:
        """Return the files under ``folder``, with paths relative to it."""
        matched_df = self._files().filter(F.col("path").startswith(f"{folder}/"))
        return TableFiles(
            matched_df.withColumn("path", F.expr(f"substring(path, {len(folder) + 2})"))
        )

    def matching(self, pattern: str) -> TableFiles:
        return TableFiles(self._files().filter(_path_fullmatch(pattern)))

    def paths(self) -> DataFrame:
        return self._files().select("path")

    def contents(self) -> DataFrame:
        return ensure_min_parallelism(
            self._files().selectExpr("path", "binary(content) as content"), "path"
        )

    def lines(self, header_parser: HeaderParser | None = None) -> DataFrame:
        block_size = block_rows(self.table.sparkSession)
        skip_rows = 1 if header_parser else 0
        split_expr = r"split(trim(leading '\n' from replace(string(content), '\r\n', '\n')), '\n') as lines"
        files = self._files().selectExpr("path", split_expr)
        file_cols = ["path", "header"] if header_parser else ["path"]
        if header_parser:
            files = files.withColumn("header", header_parser(F.expr("lines[0]")))
        offsets = files.withColumn(
            "start",
            F.expr(f"explode(sequence({skip_rows}, size(lines), {block_size}))"),
        )
        blocks = offsets.selectExpr(
            *file_cols, "start", f"slice(lines, start + 1, {block_size}) as lines"
        )
        lines = repartition_by_size(blocks, "path", "start").select(
            *file_cols, "start", F.posexplode_outer("lines")
        )
        return lines.filter("col != ''").selectExpr(
            *file_cols, "bigint(start + pos) as line_no", "col as line"
        )


@dataclass(frozen=True)
class FolderFiles:
    """All files in a directory tree, or a single file. Spark skips names that start with ``_`` or ``.``."""

    spark: SparkSession
    folder: str
    patterns: tuple[str, ...] = ()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _named(self, df: DataFrame, uri_col: str, *columns: Column | str) -> DataFrame:
        absolute_path = F.regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
        subpath = F.substr(
            absolute_path, F.lit(len(Folder(self.spark, self.folder).uri_path) + 2)
        )
        relative_path = F.when(subpath != "", subpath).otherwise(
            F.substring_index(absolute_path, "/", -1)
        )
        result = df.select(
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "path"
            ),
            *columns,
        )
        for pattern in self.patterns:
            result = result.filter(_path_fullmatch(pattern))
        return result

    def matching(self, pattern: str) -> FolderFiles:
        return replace(self, patterns=(*self.patterns, pattern))

    def paths(self) -> DataFrame:
        # Scans skip empty files, so take the paths from the file index that Spark builds for query planning.
        uris = pa.array(self._reader().text(self.folder).inputFiles(), pa.string())
        return self._named(self.spark.createDataFrame(pa.table({"uri": uris})), "uri")

    def contents(self) -> DataFrame:
        return self._named(
            self._reader().format("binaryFile").load(self.folder),
            "_metadata.file_path",
            "content",
        )

    def lines(self, header_parser: HeaderParser | None = None) -> DataFrame:
        text_df = self._reader().text(self.folder, lineSep="\n")
        line = F.regexp_replace("value", r"\r\z", "").alias("line")
        df = self._named(
            text_df, "_metadata.file_path", "_metadata.file_block_start", line
        ).filter("line != ''")
        # Row IDs increase monotonically within a file split, and the byte offset orders the splits.
        line_no_expr = "cast(file_block_start as decimal(16)) * 10000000000000000000 + monotonically_increasing_id()"
        lines = df.selectExpr("path", f"{line_no_expr} as line_no", "line")
        if not header_parser:
            return lines
        # Row IDs are not deterministic across scans, so materialize the lines before reusing them.
        lines = materialize(lines)
        first_df = lines.groupBy("path").agg(
            F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("first")
        )
        headers = first_df.withColumn("header", header_parser(F.col("header")))
        return (
            join_summary(lines, headers, ["path"])
            .filter("line_no > first")
            .drop("first")
        )
