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
select catalog_id, dataset_id, member_id, instrument, observed_at, price, volume
from series_rows
join timed using (catalog_id, dataset_id, member_id)
join datasets using (catalog_id, dataset_id)
where status = 'Subscribed'
    and member_time::date between date '2025-03-01' and date '2025-05-31'
    and ((currency in ('ALD', 'BRN') and price > 100 and not isnan(price)) or (venue = 'otc' and volume >= 1000))
