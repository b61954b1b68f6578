"""DuckDB SQL equivalents of the jobs in ``plans.meters``."""

from seriesmill.plans.forecasting_sql import forecast_features

HOURLY_METER_USAGE = r"""
with bodies as (select split(body, chr(10)) as lines from meter_files),
lines as (select regexp_extract_all(lines[1], '"([^"]*)"', 1)[2:] as names, unnest(lines[2:]) as line from bodies),
timed as (
    select names, split(line, ';') as cells,
        date_trunc('hour', trim(cells[1], '"')::timestamp - interval 1 second) as ts
    from lines where line != ''),
readings as (select ts, unnest(names) as meter, unnest(cells[2:]) as cell from timed),
hours as (
    select meter, ts, sum(coalesce(try_cast(replace(cell, ',', '.') as decimal(28, 10)), 0)) as usage
    from readings group by all),
active as (select meter from hours where ts <= timestamp '2012-01-07 16:00:00' group by meter having sum(usage) != 0),
grid as (
    select meter, unnest((select generate_series(min(ts), max(ts), interval 1 hour) from timed)) as ts from active)
select meter, ts, coalesce(usage, 0)::double as usage
from grid left join hours using (meter, ts) where ts >= timestamp '2012-01-01'
"""

METER_FORECAST_DATASET = forecast_features(
    f"({HOURLY_METER_USAGE})", "meter", ("usage",)
)
