with digits as (
    select distinct catalog_id, dataset_id, member_id, regexp_replace(member_id, '[ :T-]', '', 'g') as digits
    from series_members
),
timed as (
    select catalog_id, dataset_id, member_id,
        case when regexp_full_match(digits, '[0-9]{8}|[0-9]{12}|[0-9]{14}') and digits not like '0000%'
            then try_strptime(rpad(digits, 14, '0'), '%Y%m%d%H%M%S') end as member_time
    from digits
)
select '20250201:20250228' as dt_str, * from timed
where member_time::date between date '2025-02-01' and date '2025-02-28'
union all
select '20250131T1200:20250331T1200', * from timed
where member_time between timestamp '2025-01-31 12:00:00' and timestamp '2025-03-31 12:00:00'
union all
select '2025-03-31T09-30:2025-04-30', * from timed
where member_time >= timestamp '2025-03-31 09:30:00' and member_time::date <= date '2025-04-30'
union all
select '20250531T0000:', * from timed where member_time::date >= date '2025-05-31'
union all
select ':20250131', * from timed where member_time::date <= date '2025-01-31'
