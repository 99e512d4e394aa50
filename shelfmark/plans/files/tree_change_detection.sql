with steps as (
    select scan_no, lead(scan_no) over (order by scan_no) as next_no from (select distinct scan_no from local_files)
),
named as (
    select distinct scan_no, file_path, mtime, string_split(file_path, '/')[-1] as name,
        string_split(split_part(name, '.', 1), '__') as pieces
    from local_files
    where tree_name = 'mirror'
),
files as (
    select scan_no, pieces[2] as catalog_id, pieces[1] as dataset_id, file_path, mtime
    from named
    where regexp_full_match(name, '[^.]+\.[^.]+') and len(pieces) = 3 and not list_contains(pieces, '')
),
earlier as (
    select next_no as scan_no, catalog_id, dataset_id, file_path, mtime as earlier_mtime
    from files join steps using (scan_no)
    where next_no is not null
)
select scan_no, catalog_id, dataset_id,
    count(*) filter (earlier_mtime is null) as files_added,
    count(*) filter (mtime is null) as files_removed,
    count(*) filter (mtime != earlier_mtime) as files_modified,
    files_added + files_removed + files_modified > 0 as has_changed
from files full join earlier using (scan_no, catalog_id, dataset_id, file_path)
group by scan_no, catalog_id, dataset_id
