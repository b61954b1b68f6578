"""DuckDB SQL equivalents of the jobs in ``plans.embeddings`` that do not fit a model."""

from seriesmill.plans.bars_sql import HOURLY_BARS

_STEPS = """
select *, (row_number() over (partition by ticker order by ts) - 1)::int as pos,
    count(*) over (partition by ticker) as n
from step_embeddings
"""
_CELLS = f"select * exclude (emb), unnest(emb) as value, (generate_subscripts(emb, 1) - 1)::int as dim from ({_STEPS})"
_TRAINING_CELLS = f"select ticker, ts, dim, value::double as value from ({_CELLS}) where ts < timestamp '2023-11-01'"

DIMENSION_CORRELATIONS = f"""
with cells as ({_TRAINING_CELLS})
select a.dim as dim_a, b.dim as dim_b,
    if(min(a.value) < max(a.value) and min(b.value) < max(b.value), corr(a.value, b.value), null) as r
from cells as a join cells as b using (ticker, ts) group by all
"""

TARGET_CORRELATIONS = f"""
with correlations as (
    select dim, count(*) as n_pairs,
        if(min(value) < max(value) and min(close_px) < max(close_px), corr(value, close_px), null) as r
    from ({_TRAINING_CELLS}) join ({HOURLY_BARS}) using (ticker, ts) where close_px is not null group by dim)
select *, row_number() over (order by abs(r) desc nulls last, dim)::int as rank, rank <= 30 and r is not null as in_top
from correlations
"""

FLAT_EMBEDDINGS = f"select ts, {', '.join(f'emb[{i + 1}] as emb_{i}' for i in range(32))}, ticker from step_embeddings"

WINDOW_MAXIMA = f"""
with maxima as (
    select *, max(value) over w as peak from (select *, unnest([3, 6]) as k from ({_CELLS}))
    window w as (partition by ticker, k, dim order by pos rows between k // 2 preceding and (k - 1) // 2 following))
select ticker, ts, pos, k, list(peak order by dim) as pooled from maxima group by all
"""

MULTISCALE_MAXIMA = f"""
with maxima as (
    select *, max(value) over w as peak
    from (select *, unnest([1 << p for p in range(31) if (1 << p) + 1 < n]) as radius from ({_CELLS}))
    window w as (partition by ticker, radius, dim order by pos rows between radius preceding and radius following)),
strung as (
    select ticker, ts, count(distinct radius) as n_scales, list(peak order by radius, dim) as pooled
    from maxima group by all)
select ticker, ts, pos, coalesce(n_scales, 0)::int as n_scales, coalesce(pooled, []) as pooled
from ({_STEPS}) left join strung using (ticker, ts)
"""

SERIES_MAXIMA = f"""
select ticker, n::int as n_steps, list(peak order by dim) as pooled
from (select ticker, n, dim, max(value) as peak from ({_CELLS}) group by all) group by all
"""

HALVED_MAXIMA = f"""
with levels as (select *, unnest([p for p in range(31) if (1 << p) <= n])::int as level from ({_CELLS})),
maxima as (
    select ticker, level, (pos >> level)::bigint as step, dim, max(value) as peak
    from levels group by all having count(*) = 1 << level)
select ticker, level, step as pos, list(peak order by dim) as pooled from maxima group by all
"""
