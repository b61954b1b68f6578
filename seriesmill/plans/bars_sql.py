"""DuckDB SQL equivalents of the jobs in ``plans.bars``."""

SESSION_BARS = """
select * from minute_bars
where ts::time >= time '17:30' and ts::time < time '22:59' and dayname(ts) != 'Saturday'
"""

OHLCV = """
first(open_px order by ts, bar_id) filter (open_px is not null) as open_px,
max(high_px) as high_px,
min(low_px) as low_px,
last(close_px order by ts, bar_id) filter (close_px is not null) as close_px,
sum(volume)::bigint as volume
"""

HOURLY_BARS = f"""
select * rename (hour as ts) from (
    select ticker, date_trunc('hour', ts) as hour, {OHLCV}, avg(close_px) as mean_close
    from ({SESSION_BARS}) group by ticker, hour)
"""

CALENDAR_BARS = f"""
with bars as ({SESSION_BARS}),
labelled as (
    select '15min' as frequency, time_bucket(interval 15 minute, ts) as period, * from bars
    union all select 'day', ts::date::timestamp, * from bars
    union all select 'week', date_trunc('week', ts)::timestamp + interval 6 day, * from bars
    union all select 'month', last_day(ts)::timestamp, * from bars)
select * rename (period as ts)
from (select frequency, ticker, period, {OHLCV} from labelled group by frequency, ticker, period)
"""

HOURLY_RETURNS = f"""
with filled as (
    select ticker, ts, last_value(columns('^(open|high|low|close|volume)')::double ignore nulls) over w as '\\1'
    from ({HOURLY_BARS}) window w as (partition by ticker order by ts))
select ticker, ts,
    columns('open|high|low|close|volume') / nullif(lag(columns('open|high|low|close|volume')) over w, 0) - 1
        as '\\0_ret'
from filled window w as (partition by ticker order by ts)
"""

STUDY_SPLIT = "case when ts < timestamp '2023-11-01' then 'train' else 'test' end"
IN_STUDY_PERIOD = "ts >= timestamp '2023-10-01' and ts < timestamp '2023-11-07'"

LAG_FEATURES = f"""
with lagged as (
    select ticker, ts, close_px as target, list_reverse(list(close_px) over w) as lags
    from ({HOURLY_BARS}) window w as (partition by ticker order by ts rows between 18 preceding and 1 preceding))
select {STUDY_SPLIT} as split, * from lagged
where target is not null and list_count(lags) = 18 and {IN_STUDY_PERIOD}
"""
