with objects as (
    select arrival_no, received_at, catalog_id, try(payload::json) as body
    from notifications
    -- DuckDB accepts NaN and Infinity, which are no JSON.
    where not regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf')
),
events as (
    select arrival_no, received_at, catalog_id,
        f[1] as event_id, f[2] as event_type, f[3] as event_timestamp,
        f[4] as dataset_id, f[5] as member_id, f[6] as file_format
    from (
        select *, [
            body ->> if(json_exists(body, '$.metaData.' || name), '$.metaData.' || name, '$.' || name)
            for name in ['id', 'type', 'timestamp', 'dataset', 'seriesMember', 'distribution']
        ] as f
        from objects
        where json_type(body) = 'OBJECT'
    )
),
last_seen as (
    select catalog_id, arg_max(event_id, arrival_no) as event_id
    from events
    where event_id is not null and received_at < timestamp '2025-05-01'
    group by all
),
positions as (
    select catalog_id, event_id as last_event_id, min(arrival_no) as resume_no
    from events join last_seen using (catalog_id, event_id)
    group by all
)
select arrival_no, catalog_id, last_event_id, event_id, event_type, event_timestamp, dataset_id
from events
left join positions using (catalog_id)
where (resume_no is null or arrival_no > resume_no) and event_type is distinct from 'HeartBeatNotification'
