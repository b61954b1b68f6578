"""Column expressions for vectors and packed series (arrays with one element per time step)."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal without losing precision."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def vector_max(column: str, width: int) -> Column:
    """Aggregate vectors of length ``width`` into their element-wise maximum."""
    return F.expr(f"array({', '.join(f'max(`{column}`[{i}])' for i in range(width))})")


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def has_value(step: Column) -> Column:
    """Check whether an array contains at least one non-null element."""
    return F.array_max(step).isNotNull()


def slice_series(steps: Column | str, offset: Column, length: Column | int) -> Column:
    """Return ``length`` steps starting at the 0-based ``offset``."""
    return F.slice(steps, offset + 1, length)


def pad_series(
    steps: Column, length: Column | int, fill_value: Column, both_sides: bool = False
) -> Column:
    """Pad a series to ``length`` with ``fill_value``. Longer series are not truncated.

    Pads on the right by default. With ``both_sides``, padding is split evenly, with any extra step on the right.
    """
    total_pad = F.greatest(length - F.size(steps), F.lit(0)).cast("int")
    left_pad = (total_pad / 2).cast("int") if both_sides else F.lit(0)
    return F.concat(
        F.array_repeat(fill_value, left_pad),
        steps,
        F.array_repeat(fill_value, total_pad - left_pad),
    )


def trim_series(steps: Column, is_observed: Callable[[Column], Column]) -> Column:
    """Trim leading and trailing steps that fail ``is_observed``; return null if no step is observed."""
    observed_indices = F.transform(
        steps, lambda step, index: F.when(is_observed(step), index)
    )
    start = F.array_min(observed_indices)
    return slice_series(steps, start, F.array_max(observed_indices) - start + 1)


def center_series(
    steps: Column,
    length: Column | int,
    fill_value: Column,
    is_observed: Callable[[Column], Column],
) -> Column:
    """Centre the observed range of a series within ``length`` steps, preserving interior gaps."""
    return pad_series(
        trim_series(steps, is_observed), length, fill_value, both_sides=True
    )


def sorted_quantile(column: str, q: float) -> Column:
    """Return the linearly interpolated quantile of a sorted, null-free array column, or null if the array is empty."""
    index = f"({q!r}D * (size(`{column}`) - 1))"
    lower, upper = (
        f"get(`{column}`, int({round_fn}({index})))" for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({index} - floor({index}))")
