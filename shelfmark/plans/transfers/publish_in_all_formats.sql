select unnest(['csv', 'json', 'parquet']) as file_format, *
from (
    select catalog_id, dataset_id, member_id,
        count(*) as row_count,
        count(*) filter (isfinite(price)) as price_count,
        max(price) filter (isfinite(price)) as max_price,
        max(volume) as max_volume,
        max(observed_at) as last_observed_at,
        coalesce(sum(length(note)), 0)::bigint as note_characters
    from series_rows
    group by all
)
