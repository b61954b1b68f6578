"""DuckDB SQL equivalents of the jobs in ``plans.coverage``."""

from seriesmill.plans.bars_sql import HOURLY_BARS, SESSION_BARS

_CLOSES_PER_TICKER = (
    f"select ticker, count(close_px) as n_closes from ({SESSION_BARS}) group by ticker"
)

COLUMN_PROFILE = (
    f"with bars as (select *, ts::date as date, ts::time as time_of_day from ({SESSION_BARS}))"
    + (
        " union all ".join(
            f"""select '{name}' as column_name, count({name}) as n_filled, count(*) - count({name}) as n_null,
            {f"count(distinct {name})" if name in ("ticker", "date", "time_of_day") else "null"} as n_distinct
            from bars"""
            for name in (
                "ticker",
                "ts",
                "open_px",
                "high_px",
                "low_px",
                "close_px",
                "volume",
                "date",
                "time_of_day",
            )
        )
    )
)

CLOSES_BY_DAY = f"""
with bars as (select ts::date as day, close_px from ({SESSION_BARS})),
days as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from bars)
select day, count(close_px) as n_closes from days left join bars using (day) group by day
"""

CLOSES_BY_WEEKDAY_AND_TIME = f"""
with bars as ({SESSION_BARS})
select 'weekday' as dimension, dayname(ts) as bucket, count(close_px) as n_closes from bars group by all
union all
select 'time', strftime(ts, '%H:%M:%S'), count(close_px) from bars group by all
"""

TOP_COVERED_TICKERS = f"""
select row_number() over (order by n_closes desc, ticker)::int as rank, * from ({_CLOSES_PER_TICKER})
qualify rank <= 50
"""

COVERAGE_HISTOGRAM = f"""
with counts as ({_CLOSES_PER_TICKER}),
scoped as (
    select 'all' as scope, n_closes from counts
    union all select 'large_cap', n_closes from counts join listings using (ticker) where large_cap),
ranges as (
    select scope, if(min(n_closes) = max(n_closes), 0.5, 0) as margin,
        min(n_closes) - margin as start, (max(n_closes) + margin - start) * 0.1 as width
    from scoped group by scope),
bins as (
    select scope, bin::int as bin, start + bin * width as low, start + (bin + 1) * width as high
    from (select *, unnest(range(10)) as bin from ranges))
select bins.scope, bin, low::double as low, high::double as high, count(n_closes) as n_tickers
from bins left join scoped on bins.scope = scoped.scope and n_closes >= low and (n_closes < high or bin = 9)
group by all
"""

SECTOR_SHARES = rf"""
with downloaded as (
    select * from (select regexp_replace(file_name, '\.csv$', '') as ticker from bar_files)
    left join listings using (ticker)),
scoped as (
    select 'downloaded' as scope, sector from downloaded
    union all select 'top50', sector from downloaded semi join ({TOP_COVERED_TICKERS}) using (ticker)
    union all select 'large_cap', sector from downloaded where large_cap)
select scope, sector, count(*) as n_tickers, 100 * count(*) / sum(count(*)) over (partition by scope) as percent
from scoped group by scope, sector
"""

MISSING_DOWNLOADS = "select * from listings anti join minute_bars using (ticker)"

DENSE_TICKERS = f"""
with hours as ({HOURLY_BARS}),
counted as (
    select ticker, count(close_px) as n_filled, (select count(distinct ts) from hours) as n_hours
    from hours group by ticker)
select ticker, n_hours, n_hours - n_filled as n_missing, n_missing / n_hours as missing_ratio
from counted where 10 * n_missing < 3 * n_hours
"""

TICKER_UNIVERSE = f"""
select ticker, n_closes, n_closes / max(n_closes) over () as coverage
from ({_CLOSES_PER_TICKER}) join listings using (ticker) where large_cap
qualify 10 * n_closes > 7 * max(n_closes) over ()
"""
