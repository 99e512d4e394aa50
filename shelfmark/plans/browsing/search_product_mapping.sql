select *
from (
    select catalog_id, product_id, generate_subscripts(dataset_ids, 1)::int as entry_no,
        unnest(dataset_ids) as dataset_id
    from products
)
where regexp_matches(dataset_id, 'prices|curve|quotes', 'i') and regexp_matches(product_id, 'suite|pack', 'i')
