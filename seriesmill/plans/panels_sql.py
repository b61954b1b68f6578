"""DuckDB SQL equivalents of the ``plans.panels`` jobs."""

from seriesmill.plans.bars_sql import (
    HOURLY_BARS,
    HOURLY_RETURNS,
    IN_STUDY_PERIOD,
    STUDY_SPLIT,
)


def _filled_panel(source_sql: str, channels: tuple[str, ...]) -> str:
    neighbour_exprs = ", ".join(
        f"""last_value({name} ignore nulls) over behind as {name}_a,
        max(if({name} is null, null, pos)) over behind as {name}_from,
        first_value({name} ignore nulls) over ahead as {name}_b,
        min(if({name} is null, null, pos)) over ahead as {name}_to"""
        for name in channels
    )
    interpolation_exprs = ", ".join(
        f"""coalesce({name}, {name}_a + ({name}_b - {name}_a) * ((pos - {name}_from) / ({name}_to - {name}_from)),
        {name}_a, {name}_b)::double as {name}"""
        for name in channels
    )
    return f"""
    with observed as ({source_sql}),
    hours as (
        select *, (row_number() over (partition by split order by ts) - 1)::int as pos
        from (select distinct split, ts from observed)),
    grid as (
        select *, {neighbour_exprs}
        from (select distinct split, ticker from observed) join hours using (split)
        left join observed using (split, ticker, ts)
        window behind as (partition by split, ticker order by pos),
            ahead as (partition by split, ticker order by pos rows between current row and unbounded following))
    select split, ticker, ts, pos, {interpolation_exprs} from grid
    """


PRICE_PANEL = _filled_panel(
    f"select {STUDY_SPLIT} as split, * from ({HOURLY_BARS}) semi join listings using (ticker) where {IN_STUDY_PERIOD}",
    ("open_px", "high_px", "low_px", "close_px", "volume"),
)

RETURN_PANEL = _filled_panel(
    f"""
    with returns as ({HOURLY_RETURNS}),
    span as (select min(ts)::date as first_day, 1 + date_diff('second', min(ts), max(ts)) // 86400 as n from returns)
    select if(ts < (select first_day + round_even(0.75 * n, 0)::int from span), 'train', 'test') as split, *
    from returns
    """,
    ("open_ret", "high_ret", "low_ret", "close_ret", "volume_ret"),
)

PACKED_PRICE_PANEL = f"""
select split, ticker, list(ts order by ts) as times,
    list([open_px, high_px, low_px, close_px, volume] order by ts) as channels
from ({PRICE_PANEL}) group by split, ticker
"""

WIDE_CLOSE_PANEL = f"""
select split, ts, count(*)::int as n_tickers, list(close_px order by ticker) as closes
from ({PRICE_PANEL}) join listings using (ticker) where large_cap group by split, ts
"""

COMPACT_TRAINING_CLOSES = f"""
select ticker, ts, min(ts) over () + pos * interval 1 hour as step_ts, close_px::float as close_px
from ({PRICE_PANEL}) where split = 'train' qualify count(close_px) over (partition by ticker) > 0
"""
