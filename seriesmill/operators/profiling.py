"""Data profiling: completeness counts and distributions by series, day and group."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.times import format_time_of_day, second_of_day, weekday_name


def profile_table(df: DataFrame, distinct: Collection[str] = ()) -> DataFrame:
    """Return one row per column with non-null and null counts, plus distinct counts for columns in ``distinct``."""
    counts_df = df.selectExpr(
        "count(*) as _rows", *(f"count(`{name}`) as `{name}`" for name in df.columns)
    )
    profile_df = counts_df.unpivot("_rows", df.columns, "column_name", "n_filled")
    profile_df = profile_df.selectExpr(
        "column_name", "n_filled", "_rows - n_filled as n_null"
    )
    if not distinct:
        return profile_df.withColumn("n_distinct", F.lit(None).cast("long"))
    distinct_counts_df = df.selectExpr(
        *(f"count(distinct `{name}`) as `{name}`" for name in distinct)
    )
    return profile_df.join(
        distinct_counts_df.unpivot([], list(distinct), "column_name", "n_distinct"),
        "column_name",
        "left",
    )


def count_by_series(df: DataFrame, key: str, value: str, count_col: str) -> DataFrame:
    """Count non-null values per series."""
    return df.groupBy(key).agg(F.count(value).alias(count_col))


def count_by_day(df: DataFrame, value: str, count_col: str) -> DataFrame:
    """Count non-null values per day, zero-filling missing dates between the first and the last."""
    counts_df = df.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(value).alias(count_col)
    )
    zero_counts = F.expr(
        f"transform(sequence(min(day), max(day)), day -> struct(day, 0L as `{count_col}`))"
    )
    calendar_df = counts_df.select(
        F.inline(F.concat(F.collect_list(F.struct("day", count_col)), zero_counts))
    )
    return calendar_df.groupBy("day").agg(F.sum(count_col).alias(count_col))


def count_by_weekday_and_time(df: DataFrame, value: str, count_col: str) -> DataFrame:
    """Count non-null values by weekday name (dimension ``weekday``) and by time of day (dimension ``time``)."""
    counts_df = df.groupBy("ts").agg(F.count(value).alias(count_col))
    buckets = F.create_map(
        F.lit("weekday"),
        weekday_name("ts"),
        F.lit("time"),
        format_time_of_day(second_of_day("ts")),
    )
    bucketed_df = counts_df.select(
        F.explode(buckets).alias("dimension", "bucket"), count_col
    )
    return bucketed_df.groupBy("dimension", "bucket").agg(
        F.sum(count_col).alias(count_col)
    )


def top_series(counts_df: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """Return the top ``n`` series by count with a 1-based ``rank``. Ties are broken by ascending key."""
    top_df = counts_df.orderBy(F.desc(count_col), key).limit(n)
    sorted_df = top_df.agg(
        F.sort_array(
            F.collect_list(
                F.struct((-F.col(count_col)).alias("_order"), key, count_col)
            )
        ).alias("top")
    )
    return sorted_df.select(F.posexplode("top")).selectExpr(
        "pos + 1 as rank", f"col.`{key}`", f"col.`{count_col}`"
    )


def histogram(
    df: DataFrame, group_col: str, value: str, n_bins: int, count_col: str
) -> DataFrame:
    """Compute an equal-width histogram of an integer column per group, including empty bins.

    A zero-width range is extended by 0.5 on each side. Bins are assigned with integer arithmetic, so a value on an
    edge always falls in the upper bin. The last bin also includes its upper edge.
    """
    counts_df = df.groupBy(group_col, value).agg(F.count("*").alias(count_col))
    ranges_df = counts_df.groupBy(group_col).agg(
        F.min(value).alias("_low"), (F.max(value) - F.min(value)).alias("_span")
    )
    bin_index = F.expr(
        f"int(if(_span = 0, {n_bins // 2}, least((`{value}` - _low) * {n_bins} div _span, {n_bins - 1}))) as bin"
    )
    bin_counts_df = (
        counts_df.join(ranges_df, group_col)
        .groupBy(group_col, bin_index)
        .agg(F.sum(count_col).alias(count_col))
    )
    edge_template = f"if(_span = 0, _low - 0.5D + {{0}} / {n_bins}, _low + _span * {{0}} / {n_bins})"
    edges_df = ranges_df.withColumn(
        "bin", F.expr(f"explode(sequence(0, {n_bins - 1}))")
    ).selectExpr(
        group_col,
        "bin",
        f"{edge_template.format('bin')} as low",
        f"{edge_template.format('(bin + 1)')} as high",
    )
    return edges_df.join(bin_counts_df, [group_col, "bin"], "left").fillna(
        0, [count_col]
    )


def category_percentages(
    df: DataFrame, group_col: str, category_col: str, count_col: str
) -> DataFrame:
    """Count rows per group and category, with their ``percent`` of the group total. Null is its own category."""
    counts_df = df.groupBy(group_col, category_col).agg(F.count("*").alias(count_col))
    totals_df = counts_df.groupBy(group_col).agg(F.sum(count_col).alias("_total"))
    return (
        counts_df.join(totals_df, group_col)
        .withColumn("percent", F.expr(f"100D * `{count_col}` / _total"))
        .drop("_total")
    )


def tag_scopes(df: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per ``scope`` whose condition it matches."""
    matching_scopes = F.array(
        *(F.when(condition, name) for name, condition in scopes.items())
    )
    return df.withColumn("scope", F.explode(F.array_compact(matching_scopes)))


def crosstab(df: DataFrame, key: str, column: str, values: Sequence[int]) -> DataFrame:
    """Return ``n_rows`` per key and a zero-filled ``<column>_<value>`` count for each of ``values``."""
    count_exprs = (
        F.expr(f"count_if(`{column}` = {value}) as `{column}_{value}`")
        for value in values
    )
    return df.groupBy(key).agg(F.count("*").alias("n_rows"), *count_exprs)


def top_values_per_group(
    df: DataFrame, group_col: str, limits: Mapping[str, int]
) -> DataFrame:
    """Rank the N most frequent values of each column per group. ``limits`` maps column names to N.

    Ties are broken by ascending string value. The rank is also filtered by the largest limit, a literal, so that
    Spark can prune each group before the shuffle.
    """
    items_df = df.select(group_col, *(F.col(name).cast("string") for name in limits))
    grouped = items_df.unpivot(group_col, list(limits), "attribute", "item").groupBy(
        group_col, "attribute", "item"
    )
    window = Window.partitionBy(group_col, "attribute").orderBy(
        F.desc("n_rows"), "item"
    )
    ranked_df = grouped.agg(F.count("*").alias("n_rows")).withColumn(
        "rank", F.row_number().over(window)
    )
    limit = F.create_map(
        *(F.lit(element) for pair in limits.items() for element in pair)
    )[F.col("attribute")]
    top_df = ranked_df.filter(
        (F.col("rank") <= max(limits.values())) & (F.col("rank") <= limit)
    )
    return top_df.select(group_col, "attribute", "rank", "item", "n_rows")
