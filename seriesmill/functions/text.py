"""Strict parsing and quoting of text fields."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d+"


def number_pattern(decimal_mark: str = ".") -> str:
    """Return a regex for a decimal number. Unlike Spark's cast, it rejects whitespace, ``NaN`` and ``1d``."""
    return rf"[+-]?(?:\d+(?:[{decimal_mark}]\d*)?|[{decimal_mark}]\d+)(?:[eE][+-]?\d+)?"


def parse_number(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a field as a double; return null if it is not a finite decimal number."""
    value = (
        text
        if decimal_mark == "."
        else F.replace(text, F.lit(decimal_mark), F.lit("."))
    ).try_cast("double")
    return F.when(
        text.rlike(rf"\A{number_pattern(decimal_mark)}\z") & (F.abs(value) < math.inf),
        value,
    )


def parse_integer(text: Column) -> Column:
    """Parse a field as a long; return null if it is not a valid 64-bit integer literal."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("long"))


def unquote(text: Column) -> Column:
    """Strip one pair of enclosing single or double quotes."""
    return F.regexp_replace(text, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def series_from_filename(path: Column | str, suffix: str = r"\.csv") -> Column:
    """Strip the trailing match of the ``suffix`` regex from a file name, preserving case and any other dots."""
    return F.regexp_replace(path, suffix + r"\z", "")
