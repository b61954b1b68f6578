"""DuckDB reference queries for the ``plans.archives`` jobs that read text files."""


def _file_lines_sql(pattern: str) -> str:
    """Build a query for the non-empty lines of files whose path matches ``pattern``.

    The first capture group is the dataset name.
    """
    return f"""
    select * from (
        select file_path, regexp_extract(file_path, '{pattern}', 1) as dataset, split(lines[1], ',') as header,
            unnest(lines) as line, generate_subscripts(lines, 1) as line_no
        from (select file_path, split(decode(payload), chr(10)) as lines from archive_files
            where regexp_full_match(file_path, '{pattern}')))
    where line != ''
    """


_CASE = r"""
dataset, if(regexp_matches(file_path, '_TRAIN\.\w+$'), 'train', 'test') as split,
(row_number() over (partition by file_path order by line_no) - 1)::int as case_no
"""
_LABELS = """
select *, (row_number() over (partition by dataset order by class_name) - 1)::int as label
from (select distinct dataset, class_name from cases where split = 'train')
"""
_SCALE = (
    "avg(value) as mean, if(min(value) = max(value), 1, stddev_pop(value)) as deviation"
)

UNIVARIATE_CASES = rf"""
with cases as (
    select {_CASE}, split(line, chr(9))[1]::double as class_name,
        [if(cell = 'NaN', null, cell::double) for cell in split(line, chr(9))[2:]] as raw
    from ({_file_lines_sql(r"univariate/([^/]+)_(TRAIN|TEST)\.tsv")})),
scales as (
    select dataset, {_SCALE}
    from (select dataset, unnest(raw) as value from cases where split = 'train') group by dataset)
select dataset, split, case_no, label, raw, [(value - mean) / deviation for value in raw] as scaled
from cases left join ({_LABELS}) using (dataset, class_name) left join scales using (dataset)
"""

MULTIVARIATE_CASES = rf"""
with cases as (
    select {_CASE}, regexp_extract(line, '^[''"]([^''"]*)[''"],(.*)$', ['block', 'name']) as parts,
        parts['name'] as class_name, split(parts['block'], '\n') as channels
    from ({_file_lines_sql(r"multivariate/([^/]+)_(TRAIN|TEST)\.arff")}) where not regexp_matches(line, '^\s*([@%]|$)')),
channels as (
    select dataset, split, case_no, class_name, split(unnest(channels), ',') as cells,
        generate_subscripts(channels, 1) as channel
    from cases),
cells as (select *, try_cast(unnest(cells) as double) as value, generate_subscripts(cells, 1) as step from channels),
scales as (select dataset, channel, {_SCALE} from cells where split = 'train' group by all),
steps as (
    select dataset, split, case_no, class_name, step, list((value - mean) / deviation order by channel) as scaled
    from cells left join scales using (dataset, channel) group by all)
select dataset, split, case_no, class_name, label, list(scaled order by step) as scaled
from steps left join ({_LABELS}) using (dataset, class_name) group by all
"""

_WIDE_CELLS = f"""
select dataset, unnest(header[2:]) as series, split(line, ',')[1]::timestamp as ts,
    try_cast(unnest(split(line, ',')[2:]) as double) as reading
from ({_file_lines_sql(r"wide/([^/]+)\.csv")}) where line_no > 1
"""

WIDE_SERIES = f"select * replace (reading::float as reading) from ({_WIDE_CELLS})"

COMPACT_WIDE_SERIES = f"""
with complete as (
    select dataset, series, date_trunc('hour', ts) as hour, avg(reading) as mean from ({_WIDE_CELLS})
    group by dataset, series, hour qualify bool_and(mean is not null) over (partition by dataset, hour))
select dataset, series, hour as ts,
    min(hour) over w + (dense_rank() over w - 1) * interval 1 hour as step_ts, mean::float as reading
from complete window w as (partition by dataset order by hour)
"""

REGULAR_STACKED_SERIES = f"""
with points as (
    select dataset, split(line, ',') as cells, cells[list_position(header[2:], 'item_id') + 1] as item_id,
        cells[1]::timestamp as ts, try_cast(cells[list_position(header[2:], 'target') + 1] as float) as target
    from ({_file_lines_sql(r"stacked/([^/]+)\.csv")}) where line_no > 1
    qualify line_no = max(line_no) over (partition by dataset, item_id, ts)),
spans as (
    select dataset, item_id, min(ts) as first_ts, max(max(ts)) over (partition by dataset) as last_ts
    from points group by dataset, item_id),
grid as (select dataset, item_id, unnest(generate_series(first_ts, last_ts, interval 1 hour)) as ts from spans)
select dataset, item_id, ts, target, cells is not null as observed
from grid left join points using (dataset, item_id, ts)
"""

VENDOR_CODES = rf"""
with entries as (
    select dataset as lookup, line_no, regexp_extract(line, '^(.*): (-?\d+)$', ['name', 'code']) as parts
    from ({_file_lines_sql(r"lookup/([^/]+)\.yaml")}) where not starts_with(line, '#') and trim(line) != '')
select lookup, if(regexp_full_match(parts.name, '".*"|''.*'''), parts.name[2:-2], parts.name) as ticker,
    arg_max(parts.code::bigint, line_no) as code
from entries group by all
"""
