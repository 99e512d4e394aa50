with listed as (
    select distinct p.catalog_id, p.product_id, p.product_no, p.is_active, d.dataset_no
    from (select *, unnest(dataset_ids) as listed_id from products) as p
    join datasets as d on d.catalog_id = p.catalog_id
        and translate(d.dataset_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(p.listed_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
limited as (
    select *
    from datasets
    where (regexp_matches(dataset_id, 'bond|curve|spreads?', 'i')
            or regexp_matches(description, 'bond|curve|spreads?', 'i'))
        and dataset_no in (select dataset_no from listed where is_active)
    qualify row_number() over (partition by catalog_id order by dataset_no) <= 50
)
select catalog_id, dataset_id, title, container_type,
    case when regions is not null then coalesce(list_aggregate(regions, 'string_agg', ', '), '') end as region,
    case when categories is not null then coalesce(list_aggregate(categories, 'string_agg', ', '), '') end as category,
    coverage_start_date, coverage_end_date, description, status, dataset_type
from limited
where status = 'Subscribed' and dataset_type = 'Source'
