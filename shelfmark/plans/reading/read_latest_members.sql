with latest as (
    select catalog_id, dataset_id, member_id
    from series_members
    qualify row_number() over (
        partition by catalog_id, dataset_id order by created_date desc nulls last, member_id desc) = 1
)
select catalog_id, dataset_id, member_id, instrument, observed_at, price, volume, currency, venue, note
from series_rows
join latest using (catalog_id, dataset_id, member_id)
join datasets using (catalog_id, dataset_id)
where status = 'Subscribed'
