"""DuckDB SQL equivalents of the ``plans.metric_series`` jobs that do not fit a model."""

FAMILY_POINTS = r"""
with files as (
    select file_path as series_id, split(body, chr(10)) as lines, split(lines[1], ',') as header,
        case when regexp_full_match(file_path, 'A1Benchmark/real_[^/]*\.csv') then 1
            when regexp_full_match(file_path, 'A2Benchmark/synthetic_[^/]*\.csv') then 2
            when regexp_full_match(file_path, 'A3Benchmark/A3Benchmark-TS[^/]*\.csv') then 3
            when regexp_full_match(file_path, 'A4Benchmark/A4Benchmark-TS[^/]*\.csv') then 4 end as family
    from metric_files),
lines as (
    select series_id, family, header, split(unnest(lines), ',') as cells, generate_subscripts(lines, 1) as line_no
    from files where family is not null),
fields as (
    select series_id, family, line_no,
        cells[list_position(header, if(family <= 2, 'timestamp', 'timestamps'))] as time,
        try_cast(cells[list_position(header, 'value')] as double) as value,
        cells[list_position(header, if(family <= 2, 'is_anomaly', 'anomaly'))] as label
    from lines)
select series_id, family, if(family = 1, 1483225200 + 3600 * time::bigint, time::bigint) as epoch_s,
    if(isfinite(value), value, null) as reading, label::int as is_anomaly
from fields where regexp_full_match(time, '[+-]?\d+') and label in ('0', '1')
qualify line_no = max(line_no) over (partition by series_id, epoch_s)
"""

SCALED_KPI_BATCHES = """
with points as (select distinct * from kpi_points),
scales as (
    select kpi_id, avg(reading) as mean, stddev_samp(reading) as deviation from points
    where batch_no = 1 group by kpi_id having min(reading) < max(reading))
select kpi_id || '_t' || batch_no as series_id, epoch_s,
    (row_number() over (partition by kpi_id, batch_no order by epoch_s) - 1)::int as pos,
    (reading - mean) / deviation as z, is_anomaly
from points left join scales using (kpi_id)
"""

TRAINING_CHUNKS = """
with series as (
    select kpi_id, list(reading order by epoch_s) as readings, max(count(*)) over () as t, greatest(t // 3000, 1) as s
    from (select distinct * from kpi_points) group by kpi_id),
cuts as (
    select *, chunk_no * (t // s) + least(chunk_no, t % s) as start, t // s + (chunk_no < t % s)::int as size
    from (select *, unnest(range(s)) as chunk_no from series)),
chunks as (
    select kpi_id, chunk_no, t // s + (t % s > 0)::int as n, list_resize(readings[start + 1:start + size], n) as chunk
    from cuts),
shifts as (
    select *, (filled[1] + n - 1 - filled[-1]) // 2 - filled[1] as shift
    from (select *, [i for i in range(n) if chunk[i + 1] is not null] as filled from chunks))
select kpi_id, chunk_no::int as chunk_no, [chunk[(i - shift + n) % n + 1] for i in range(n)] as readings
from shifts where len(filled) > 0
"""

ORDERED_KPI_DELIVERIES = """
select kpi_id, batch_no, epoch_s,
    (row_number() over (partition by kpi_id, batch_no order by epoch_s) - 1)::int as pos, reading, is_anomaly
from (select distinct * from kpi_points)"""
