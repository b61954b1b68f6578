"""DuckDB reference queries for the ``plans.alerts`` jobs that do not use an encoder."""

_SCORES = """
select *, if(abs(trailing_mean) < 1e-9, null, (reading - trailing_mean) / trailing_mean) as score
from (
    select *, (row_number() over (partition by kpi_id order by epoch_s) - 1)::int as pos,
        case when count(*) over w < 21 then null
            when min(reading) over w = max(reading) over w then min(reading) over w
            else avg(reading) over w end as trailing_mean
    from (select distinct * from kpi_points where reading is not null)
    window w as (partition by kpi_id order by epoch_s rows between 21 preceding and 1 preceding))
"""


def _suppress_repeats_sql(flags_sql: str) -> str:
    """Build a query that derives ``alert`` from ``flagged``, suppressing repeats per KPI in ``place`` order."""
    return f"""
    with recursive flags as materialized ({flags_sql}),
    raised as materialized (
        select kpi_id, place, row_number() over (partition by kpi_id order by place) as flag_no
        from flags where flagged = 1),
    walk as (
        select kpi_id, flag_no, place as last_alert from raised where flag_no = 1
        union all
        select raised.kpi_id, raised.flag_no, if(place < 7 or place - last_alert > 7, place, last_alert)
        from walk join raised on raised.kpi_id = walk.kpi_id and raised.flag_no = walk.flag_no + 1)
    select flags.*, coalesce(alert, 0) as alert
    from flags left join (select distinct kpi_id, last_alert as place, 1 as alert from walk) using (kpi_id, place)
    """


def _regular_grid_sql(points_sql: str) -> str:
    """Build a query that left-joins each KPI's regular time grid to its points, giving one row per slot."""
    return f"""
    with points as materialized ({points_sql}),
    spans as (
        select kpi_id, min(epoch_s) as origin, max(epoch_s) as latest, coalesce(min(gap), 1) as step
        from (select *, epoch_s - lag(epoch_s) over (partition by kpi_id order by epoch_s) as gap from points)
        group by kpi_id)
    select *, origin + slot * step as slot_epoch_s
    from (select *, unnest(range((latest - origin) // step + 1)) as slot from spans)
    left join (select points.*, (epoch_s - origin) // step as slot from points join spans using (kpi_id))
        using (kpi_id, slot)
    """


TRAILING_MEAN_SCORES = (
    f"select kpi_id, epoch_s, pos, trailing_mean, score from ({_SCORES})"
)

TEST_POINT_ALERTS = _suppress_repeats_sql(f"""
    with scores as ({_SCORES}),
    thresholds as (
        select kpi_id, avg(score) + 4 * stddev_pop(score) as threshold from scores
        where batch_no = 1 and pos >= 22 group by kpi_id)
    select *, coalesce(score > threshold, false)::int as flagged,
        row_number() over (partition by kpi_id order by epoch_s) - 1 as place
    from scores left join thresholds using (kpi_id) where batch_no = 2
""")

THRESHOLD_ALERTS = f"select kpi_id, epoch_s, is_anomaly, threshold, flagged, alert from ({TEST_POINT_ALERTS})"

_EXPANDING_FLAGS = f"""
select *, pos as place,
    if(count(score) over w >= greatest(warm_up, 1), avg(score) over w + 4 * stddev_pop(score) over w, null)
        as threshold,
    coalesce(score > threshold, false)::int as flagged
from (select *, count(*) over (partition by kpi_id) // 10 as warm_up from ({_SCORES}))
window w as (partition by kpi_id order by epoch_s)
"""

EXPANDING_ALERTS = f"""
select kpi_id, epoch_s, threshold, flagged, alert from ({_suppress_repeats_sql(_EXPANDING_FLAGS)}) where pos >= warm_up
"""

DENSE_LABEL_GRID = f"""
select kpi_id, slot, slot_epoch_s, epoch_s is not null as observed, coalesce(is_anomaly, 0) as is_anomaly
from ({_regular_grid_sql("select distinct * from kpi_points")})
"""

SEGMENT_ADJUSTED_ALERTS = f"""
with slots as (
    select kpi_id, slot, coalesce(is_anomaly, 0) as is_anomaly, coalesce(alert, 0) as alert
    from ({_regular_grid_sql(THRESHOLD_ALERTS)})),
runs as (select *, slot - row_number() over (partition by kpi_id, is_anomaly order by slot) as run from slots),
timed as (select *, slot - min(slot) over (partition by kpi_id, is_anomaly, run) <= 7 as early from runs)
select kpi_id, slot, is_anomaly, alert,
    if(is_anomaly = 1, max(alert) filter (early) over (partition by kpi_id, is_anomaly, run), alert) as adjusted
from timed
"""

ADJUSTED_ALERT_SCORES = f"""
select count(*) filter (is_anomaly = 1 and adjusted = 1) as tp,
    count(*) filter (is_anomaly = 0 and adjusted = 1) as fp,
    count(*) filter (is_anomaly = 1 and adjusted = 0) as fn,
    tp / greatest(tp + fp, 1) as precision,
    tp / greatest(tp + fn, 1) as recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) as f1
from ({SEGMENT_ADJUSTED_ALERTS})
"""
