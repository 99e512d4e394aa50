with listed as (
    select distinct p.catalog_id, p.product_id, p.product_no, p.is_active, d.dataset_no
    from (select *, unnest(dataset_ids) as listed_id from products) as p
    join datasets as d on d.catalog_id = p.catalog_id
        and translate(d.dataset_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(p.listed_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
select datasets.catalog_id, dataset_id, arg_min(product_id, product_no) as product_id
from datasets
left join listed using (dataset_no)
group by all
