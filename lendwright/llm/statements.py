"""DuckDB reference queries that tests compare with three of the plans. They read views named after the tables."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as size, unnest(words) as word, unnest(range(len(words))) as place from words
), shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word, 1) over in_text, lead(word, 2) over in_text) as shingle
    from placed
    window in_text as (partition by doc_id order by place)
    qualify row_number() over in_text <= greatest(size - 2, 1)
), sizes as (
    select doc_id, count(*) as size from shingles group by all
), in_common as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles as a join shingles as b using (shingle)
    group by all
), links as (
    select one, other
    from in_common join sizes as a on a.doc_id = one join sizes as b on b.doc_id = other
    where 100 * shared >= 85 * (a.size + b.size - shared)
), reached (doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, links.other from reached join links on links.one = reached.other
)
select doc_id, coalesce(any_value(size), 0) as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached left join sizes using (doc_id)
group by doc_id
"""

URL_VERDICTS_SQL = """
with rules (rule_host, rule_path, verdict) as (
    values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts as (
    select row_number() over () as row_no, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') as verdict
from parts left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by row_no order by length(rule_host || rule_path) desc) = 1
"""

ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as hex,
        min(page_id) over (partition by coalesce(html, '')) as first
    from pages
)
select page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + (('0x' || substr(hex, 1 + 5 * (i // 4), 5))::bigint >> (15 - 5 * (i % 4))) % 32,
        1
    )), '') as payload_digest,
    if(page_id is not distinct from first, 'response', 'revisit') as record_type,
    if(page_id is not distinct from first, null, first) as refers_to
from payloads
"""
