with typed as (
    select *, coalesce(attribute_index, -1) as place,
        case lower(regexp_replace(coalesce(data_type, 'String'), '(?s)^.*\.|^[\s\v]+|[\s\v]+$', '', 'g'))
            when 'string' then 'string' when 'boolean' then 'boolean' when 'binary' then 'binary'
            when 'decimal' then 'decimal(38,18)' when 'float' then 'float' when 'double' then 'double'
            when 'timestamp' then 'timestamp' when 'datetime' then 'timestamp' when 'date' then 'date'
            when 'long' then 'bigint' when 'integer' then 'int' when 'short' then 'smallint' when 'byte' then 'tinyint'
            else 'unknown'
        end as column_type
    from dataset_attributes
)
select catalog_id, dataset_id,
    list(attribute_id order by place, attribute_no) as column_names,
    list(column_type order by place, attribute_no) as column_types,
    coalesce(list(attribute_id order by place, attribute_no) filter (is_dataset_key), []) as key_columns,
    bool_and(column_type != 'unknown') as is_usable
from typed
group by catalog_id, dataset_id
