with found as (
    select true as id_only, * from products where regexp_matches(product_id, 'bond|credit|freight', 'i')
    union all
    select false, * from products
    where regexp_matches(product_id, 'bond|credit|freight', 'i')
        or regexp_matches(description, 'bond|credit|freight', 'i')
)
select id_only, catalog_id, product_id, title,
    case when regions is not null then coalesce(list_aggregate(regions, 'string_agg', ', '), '') end as region,
    case when categories is not null then coalesce(list_aggregate(categories, 'string_agg', ', '), '') end as category,
    status, description
from found
qualify row_number() over (partition by id_only, catalog_id order by product_no) <= 25
