"""DuckDB SQL for the final output of the jobs in ``plans.live`` that have no batch equivalent."""

from seriesmill.plans.alerts_sql import TEST_POINT_ALERTS
from seriesmill.plans.bars_sql import OHLCV, SESSION_BARS

COUNTED_HOURLY_BARS = f"""
select * rename (hour as ts) from (
    select ticker, date_trunc('hour', ts) as hour, {OHLCV}, count(*) as n_rows
    from ({SESSION_BARS}) group by ticker, hour)
"""

RAISED_ALERTS = f"select kpi_id, epoch_s, reading, score, threshold from ({TEST_POINT_ALERTS}) where alert = 1"
