with calls as (
    select request_id, verb, term_id, is_kde,
        lower(target_node.entity_type) as entity_type, target_node.entity_id, target_node.attribute_id,
        if(entity_type = 'dataset', target_node.data_space, null) as data_space
    from lineage_requests
    where link_kind = 'term' and verb in ('link', 'update', 'unlink')
)
select entity_type, entity_id, attribute_id, data_space, term_id,
    arg_max(is_kde, request_id) filter (verb != 'unlink') as is_kde
from calls
where (entity_type || entity_id || attribute_id || term_id) is not null
    and (entity_type != 'dataset' or data_space != '')
    and (verb = 'unlink' or calls.is_kde is not null)
group by entity_type, entity_id, attribute_id, data_space, term_id
having arg_max(verb, request_id) filter (verb != 'update') = 'link'
