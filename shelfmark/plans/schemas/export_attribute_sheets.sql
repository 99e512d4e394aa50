select catalog_id, dataset_id,
    row_number() over (
        partition by catalog_id, dataset_id order by coalesce(attribute_index, -1), attribute_no)::int as row_no,
    attribute_id, attribute_index, title, data_type, is_dataset_key, description, source_name
from dataset_attributes
semi join datasets using (catalog_id, dataset_id)
union all
select catalog_id, dataset_id, 1,
    'example_attribute', 0, 'Example Attribute', 'String', false, 'Example Attribute', null
from datasets
anti join dataset_attributes using (catalog_id, dataset_id)
