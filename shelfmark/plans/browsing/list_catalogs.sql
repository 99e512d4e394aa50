select catalog_id,
    count(*) filter (kind = 'product') as product_count,
    count(*) filter (kind = 'dataset') as dataset_count,
    count(*) filter (kind = 'subscription') as subscribed_count,
    count(*) filter (kind = 'member') as member_count,
    count(*) filter (kind = 'file') as file_count
from (
    select catalog_id, 'product' as kind from products
    union all
    select catalog_id, 'dataset' from datasets
    union all
    select catalog_id, 'subscription' from datasets where status = 'Subscribed'
    union all
    select catalog_id, 'member' from series_members group by catalog_id, dataset_id, member_id
    union all
    select catalog_id, 'file' from distribution_files
)
group by catalog_id
