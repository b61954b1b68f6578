"""DuckDB SQL equivalents of the jobs in ``plans.downloads``."""

from seriesmill.plans.bars_sql import SESSION_BARS

_BAR_LINES = r"""
with bodies as (select file_name, regexp_split_to_array(body, '\r?\n') as lines from bar_files),
lines as (select file_name, unnest(lines) as line, generate_subscripts(lines, 1) as line_no from bodies),
fields as (select *, split(line, ',') as f from lines where line != '')
select file_name, line_no,
    try_strptime(f[1] || ' ' || f[2], '%Y%m%d %H%M%S') as ts,
    try_cast(f[3] as double) as open_px, try_cast(f[4] as double) as high_px,
    try_cast(f[5] as double) as low_px, try_cast(f[6] as double) as close_px,
    try_cast(f[7] as bigint) as volume,
    regexp_full_match(line, '\d{8},\d{6}(,([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?){4},[+-]?\d+')
        and ts is not null and volume is not null as valid
from fields
"""

FILE_AUDIT = f"""
select file_name,
    case when count(line_no) = 0 then 'empty' when bool_and(valid) then 'ok' else 'malformed' end as status,
    count(line_no) as n_lines,
    count(*) filter (not valid) as n_bad
from bar_files left join ({_BAR_LINES}) using (file_name) group by file_name
"""

_VALID_FILE_LINES = rf"""
select regexp_replace(file_name, '\.csv$', '') as ticker, ts, open_px, high_px, low_px, close_px, volume, line_no
from ({_BAR_LINES}) qualify bool_and(valid) over (partition by file_name)
"""

CONSOLIDATED_BARS = f"select * exclude (line_no) from ({_VALID_FILE_LINES})"

LATEST_BARS = """
select ticker, ts, bar_id, open_px, high_px, low_px, close_px, volume from minute_bars
qualify bar_id = max(bar_id) over (partition by ticker, ts)
"""

MERGED_BARS = f"""
with stored as ({LATEST_BARS}),
download as (
    select * exclude (line_no) from ({_VALID_FILE_LINES}) qualify line_no = max(line_no) over (partition by ticker, ts))
select download.*, case when bar_id is null then 'inserted' else 'replaced' end as outcome
from download left join stored using (ticker, ts)
union all
select * exclude (bar_id), 'kept' from stored anti join download using (ticker, ts)
"""

SESSION_BARS_WITH_CALENDAR = f"""
select *, ts::date as day, dayname(ts) as weekday, strftime(ts, '%H:%M:%S') as time_of_day from ({SESSION_BARS})
"""
