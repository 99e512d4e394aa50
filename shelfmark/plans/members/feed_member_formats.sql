with pages as (
    select distinct listing_id, page_no, catalog_id,
        json_transform(
            try(payload::json),
            '{"datasets": [{"key": "VARCHAR", "distributions": [{"key": "VARCHAR", "values": ["VARCHAR"]}]}]}'
        ).datasets as mentions
    from change_pages
),
first_mentions as (
    select catalog_id, mention.key as dataset_id, mention.distributions
    from (select *, unnest(mentions) as mention, generate_subscripts(mentions, 1) as place from pages)
    where mention.key is not null
    qualify row_number() over (partition by catalog_id, mention.key order by listing_id, page_no, place) = 1
),
entries as (
    select catalog_id, dataset_id, unnest(distributions) as entry, generate_subscripts(distributions, 1) as entry_no
    from first_mentions
)
select catalog_id, dataset_id, entry_no::int as entry_no, entry.values[6] as member_id, entry.values[7] as file_format
from entries
where len(entry.values) > 6
