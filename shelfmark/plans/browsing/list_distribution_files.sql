select catalog_id, dataset_id, member_id, file_format,
    list(file_name order by file_id) as file_names,
    count(*) as file_count,
    sum(octet_length(file_bytes))::bigint as total_bytes
from distribution_files
semi join series_members using (catalog_id, dataset_id, member_id)
group by all
