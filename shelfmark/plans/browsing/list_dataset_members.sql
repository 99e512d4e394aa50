with listed as (
    select distinct *, regexp_replace(member_id, '[ :T-]', '', 'g') as digits from series_members
),
served as (
    select catalog_id, dataset_id, member_id, list_sort(list(distinct file_format)) as file_formats
    from distribution_files
    group by all
)
select catalog_id, dataset_id, member_id,
    case when regexp_full_match(digits, '[0-9]{8}|[0-9]{12}|[0-9]{14}') and digits not like '0000%'
        then try_strptime(rpad(digits, 14, '0'), '%Y%m%d%H%M%S') end as member_time,
    created_date, from_date, to_date,
    coalesce(file_formats, []) as file_formats,
    row_number() over newest_first = 1 as is_latest
from listed
left join served using (catalog_id, dataset_id, member_id)
window newest_first as (partition by catalog_id, dataset_id order by created_date desc nulls last, member_id desc)
