"""DuckDB SQL equivalents of the jobs in ``plans.forecasting`` that do not use an encoder."""

_CALENDAR = (
    "minute(ts)",
    "hour(ts)",
    "(isodow(ts) - 1)",
    "day(ts)",
    "dayofyear(ts)",
    "month(ts)",
    "week(ts)",
)


def _split_steps(table: str, key: str) -> str:
    return f"""
    select *, (row_number() over (partition by {key} order by ts) - 1)::int as pos,
        count(*) over (partition by {key}) as n,
        case when pos < floor(0.6 * n) then 'train' when pos < floor(0.8 * n) then 'valid' else 'test' end as split
    from (select distinct * from {table})
    """


def _zscore(value: str, key: str) -> str:
    min_expr, max_expr, mean_expr, stddev_expr = (
        f"{statistic}({value}) filter (split = 'train') over (partition by {key})"
        for statistic in ("min", "max", "avg", "stddev_pop")
    )
    return f"({value} - {mean_expr}) / if({min_expr} = {max_expr}, 1, {stddev_expr})"


def forecast_features(table: str, key: str, channels: tuple[str, ...]) -> str:
    """Build a query that splits each series and standardises its calendar covariates and channels."""
    features = ", ".join(_zscore(value, key) for value in (*_CALENDAR, *channels))
    return f"select {key}, ts, pos, split, [{features}] as features from ({_split_steps(table, key)})"


_STEPS = _split_steps("station_readings", "station_id")

FORECAST_DATASET = forecast_features(
    "station_readings", "station_id", ("load_a", "load_b", "load_c", "oil_temp")
)

FIXED_ROW_SPLITS = f"""
select station_id, ts, pos, split, oil_temp as target, {_zscore("oil_temp", "station_id")} as z
from (select * replace (case when pos < 8640 then 'train' when pos < 11520 then 'valid' else 'test' end as split)
    from ({_STEPS}) where pos < 14400)
"""

CAUSAL_CONTEXTS = f"""
select station_id, ts, pos, list_reverse(list_resize(list_reverse(list(oil_temp) over w), 201)) as context
from ({_STEPS}) window w as (partition by station_id order by ts rows between 200 preceding and current row)
"""

HORIZON_LABELS = f"""
select station_id, ts, pos, split, flatten(list([load_a, load_b, load_c, oil_temp]) over w) as labels
from ({_STEPS})
window w as (partition by station_id, split order by ts rows between 1 following and 24 following)
qualify count(*) over w = 24 and (split != 'train' or pos >= 200)
"""
