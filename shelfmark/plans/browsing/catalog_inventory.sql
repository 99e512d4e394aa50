with digits as (
    select distinct catalog_id, dataset_id, member_id, regexp_replace(member_id, '[ :T-]', '', 'g') as digits
    from series_members
),
timed as (
    select catalog_id, dataset_id, member_id,
        case when regexp_full_match(digits, '[0-9]{8}|[0-9]{12}|[0-9]{14}') and digits not like '0000%'
            then try_strptime(rpad(digits, 14, '0'), '%Y%m%d%H%M%S') end as member_time
    from digits
),
listed as (
    select distinct p.catalog_id, p.product_id, p.product_no, p.is_active, d.dataset_no
    from (select *, unnest(dataset_ids) as listed_id from products) as p
    join datasets as d on d.catalog_id = p.catalog_id
        and translate(d.dataset_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(p.listed_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
select catalog_id, dataset_id,
    coalesce(product_count, 0) as product_count,
    coalesce(attribute_count, 0) as attribute_count,
    coalesce(member_count, 0) as member_count,
    first_member_time,
    last_member_time,
    coalesce(file_count, 0) as file_count,
    coalesce(total_bytes, 0)::bigint as total_bytes
from datasets
left join (select dataset_no, count(*) as product_count from listed group by all) using (dataset_no)
left join (
    select catalog_id, dataset_id, count(*) as attribute_count from dataset_attributes group by all
) using (catalog_id, dataset_id)
left join (
    select catalog_id, dataset_id, count(*) as member_count,
        min(member_time) as first_member_time, max(member_time) as last_member_time
    from timed group by all
) using (catalog_id, dataset_id)
left join (
    select catalog_id, dataset_id, count(*) as file_count, sum(octet_length(file_bytes)) as total_bytes
    from distribution_files group by all
) using (catalog_id, dataset_id)
