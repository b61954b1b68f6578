"""DuckDB SQL equivalents of the exact jobs in ``plans.bands``, using their default forecasters."""

from seriesmill.plans.bars_sql import HOURLY_BARS

_BAND = ", ".join(
    f"quantile_cont(predicted, {percent / 100}::double) as q{percent}"
    for percent in (10, 50, 90)
)
_TRUTH = "select distinct station_id, ts, oil_temp as truth from station_readings"

FORECAST_BANDS = f"""
select station_id, ts, count(predicted) as n_samples, {_BAND}
from (select distinct * from forecast_samples) group by station_id, ts
"""

MEDIAN_FORECAST_ERRORS = f"""
select ts, count(*) as n_pairs, avg(error * error) as mse, sqrt(mse) as rmse, avg(abs(error)) as mae,
    avg(abs(error) / greatest(abs(truth), pow(2, -52))) as mape
from (select ts, truth, q50 - truth as error from ({FORECAST_BANDS}) join ({_TRUTH}) using (station_id, ts))
where error is not null group by ts
"""

SEASONAL_BACKTEST = f"""
with truths as ({_TRUTH}),
held_out as (select generate_series(max(ts) - interval 23 hour, max(ts), interval 1 hour) as hours from truths),
stations as (
    select station_id from truths group by station_id
    having min(ts) <= (select hours[1] from held_out) - interval 32 hour),
hours as (select station_id, unnest((select hours from held_out)) as ts from stations),
draws as (
    select wanted.*, truth as predicted from (select *, unnest(range(1, 101)) as s from hours) as wanted
    left join truths on truths.station_id = wanted.station_id and truths.ts = wanted.ts - s * interval 24 hour)
select station_id, ts, truth, list(predicted order by s) as samples, {_BAND}
from draws left join truths using (station_id, ts) group by all
"""

FUTURE_FORECAST_BANDS = f"""
with series as (
    select ticker, max(ts) as origin_ts, list(close_px order by ts) as c, count(*) as n
    from ({HOURLY_BARS}) where close_px is not null group by ticker having n >= 32),
steps as (select *, unnest(range(1, 13))::int as step from series),
draws as (select *, unnest([c[n] + c[n - s] - c[n - s - step] for s in range(20)]) as predicted from steps)
select ticker, origin_ts, step, {_BAND} from draws group by all
"""
