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
)
select source_catalog, source_dataset, target_catalog, target_dataset, min(request_id) as first_request_id
from edges
group by all
