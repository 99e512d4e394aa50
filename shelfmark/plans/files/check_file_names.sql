with names as (
    select distinct file_path, string_split(file_path, '/')[-1] as name from local_files where tree_name = 'mirror'
),
parsed as (
    select *, string_split(split_part(name, '.', 1), '__') as pieces,
        len(pieces) = 3 and pieces[1] != '' and pieces[2] != '' as is_valid,
        regexp_extract(name, '(?s).(\.[^.]+)$', 1) as suffix
    from names
)
select file_path, is_valid,
    if(is_valid, pieces[1], null) as dataset_id,
    if(is_valid, pieces[2], null) as catalog_id,
    if(is_valid, pieces[3], null) as member_id,
    if(is_valid, regexp_extract(name, '(?s)\.(.*)', 1), null) as extension,
    regexp_replace(left(name, length(name) - length(suffix)), '[^A-Za-z0-9_-]', '_', 'g') || suffix as clean_name
from parsed
