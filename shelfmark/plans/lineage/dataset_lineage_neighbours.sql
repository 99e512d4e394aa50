with edges as (
    select request_id, position,
        source.data_space as source_catalog, source.entity_id as source_dataset,
        target_node.data_space as target_catalog, target_node.entity_id as target_dataset
    from (
        select *, unnest(source_nodes) as source, generate_subscripts(source_nodes, 1) as position
        from lineage_requests
        where link_kind = 'dataset' and verb = 'link'
    )
    where source.data_space is not null and source.entity_id is not null
        and target_node.data_space is not null and target_node.entity_id is not null
),
sides as (
    select source_catalog as catalog_id, source_dataset as dataset_id, 'produced' as relation,
        target_catalog as other_catalog, target_dataset as other_dataset, request_id, position
    from edges
    union all
    select target_catalog, target_dataset, 'source', source_catalog, source_dataset, request_id, position
    from edges
    where source_catalog != target_catalog or source_dataset != target_dataset
),
deciding as (
    select *
    from sides
    semi join datasets using (catalog_id, dataset_id)
    qualify row_number() over (
        partition by catalog_id, dataset_id, other_dataset order by request_id desc, position desc) = 1
)
select deciding.catalog_id, deciding.dataset_id, relation,
    if(other.status = 'Restricted', 'Access Restricted', other_dataset) as neighbour_dataset,
    if(other.status = 'Restricted', 'Access Restricted', other_catalog) as neighbour_catalog,
    if(other.status = 'Restricted' or other.dataset_no is null, 'Access Restricted', other.title) as neighbour_title
from deciding
left join datasets as other on other.catalog_id = other_catalog and other.dataset_id = other_dataset
