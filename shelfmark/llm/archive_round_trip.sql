with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha1(coalesce(html, '')) as payload_digest
    from pages
),
referring as (
    select *, if(payload_bytes >= 1000, nullif(max(page_id) over (partition by payload_digest), page_id), null) as refers_to
    from payloads
)
select
    page_id,
    payload_bytes,
    payload_digest,
    if(refers_to is null, 'response', 'revisit') as record_type,
    refers_to,
    null::varchar as error
from referring
