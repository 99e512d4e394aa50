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
counted as (
    select *, try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%SZ') as event_at
    from events
    where event_type is distinct from 'HeartBeatNotification' and dataset_id is not null
        and strftime(event_at, '%Y-%m-%dT%H:%M:%SZ') = event_timestamp
    qualify arrival_no = min(arrival_no) over (partition by catalog_id, event_id, event_type, event_timestamp)
)
select catalog_id, dataset_id, count(*) over (partition by catalog_id, dataset_id) as event_count,
    event_at as last_event_at, event_type as last_event_type, member_id as last_member_id
from counted
qualify row_number() over (partition by catalog_id, dataset_id order by event_at desc, arrival_no desc) = 1
