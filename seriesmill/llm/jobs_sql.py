"""DuckDB reference queries for the text job outputs that can be expressed in SQL."""

EXACT_DEDUP_SQL = r"""
select doc_id, min(doc_id) over equal as keep_id, count(*) over equal as group_size,
    doc_id = min(doc_id) over equal as kept, text_sha256
from (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents where doc_id is not null)
window equal as (partition by text_sha256)"""

LONGEST_URL_RULES_SQL = r"""
with rules (domain, prefix) as (
    values ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
urls as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages)
select page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) as rule
from urls left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
group by page_id, host, path"""
