"""DuckDB SQL equivalents of the ``plans.price_models`` jobs that do not fit a model."""

from seriesmill.plans.bars_sql import HOURLY_BARS, HOURLY_RETURNS

COMPOUNDED_PRICES = f"""
with returns as (
    select ticker, ts, close_ret, lag(close_ret) over (partition by ticker order by ts) as forecast
    from ({HOURLY_RETURNS})),
anchors as (
    select ticker, last(close_px order by ts) as anchor from ({HOURLY_BARS})
    where ts >= timestamp '2023-10-01' and ts < timestamp '2023-11-01' group by ticker)
select ticker, ts, anchor,
    if(close_ret is null, null, anchor * product(1 + close_ret) over w) as true_price,
    if(forecast is null, null, anchor * product(1 + forecast) over w) as predicted_price
from returns join anchors using (ticker)
where anchor is not null and ts >= timestamp '2023-11-01' and ts < timestamp '2023-11-07'
window w as (partition by ticker order by ts)
"""
