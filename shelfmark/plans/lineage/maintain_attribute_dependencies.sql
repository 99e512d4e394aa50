with calls as (
    select distinct request_id, verb, [
        {
            kind: lower(node.entity_type), entity: node.entity_id, attribute: node.attribute_id,
            space: if(lower(node.entity_type) = 'dataset', node.data_space, null)
        }
        for node in list_prepend(target_node, coalesce(source_nodes, []))
    ] as nodes
    from lineage_requests
    where link_kind = 'attribute' and verb in ('link', 'unlink')
),
named as (
    select request_id, verb, nodes[1] as target, unnest(nodes[2:]) as source
    from calls
    where list_bool_and([
        (n.kind || n.entity || n.attribute) is not null and (n.kind != 'dataset' or coalesce(n.space, '') != '')
        for n in nodes
    ])
)
select source.kind as source_type, source.entity as source_entity,
    source.attribute as source_attribute, source.space as source_space,
    target.kind as target_type, target.entity as target_entity,
    target.attribute as target_attribute, target.space as target_space,
    max(request_id) as last_request_id
from named
group by all
having arg_max(verb, request_id) = 'link'
