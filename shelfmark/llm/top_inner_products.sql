with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as vector
    from embeddings
    where len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
),
scores as (
    select
        queries.vec_id as query_id,
        candidates.vec_id,
        list_sum(list_transform(list_zip(queries.vector, candidates.vector), lambda p: p[1] * p[2]))::bigint as score
    from vectors as queries
    join vectors as candidates on candidates.vec_id != queries.vec_id
    where queries.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scores
qualify rank <= 5
