select catalog_id, dataset_id, member_id, created_date,
    count(*) over (partition by catalog_id, dataset_id, created_date) as tied_members
from (select distinct catalog_id, dataset_id, member_id, created_date from series_members)
qualify row_number() over (
    partition by catalog_id, dataset_id order by created_date desc nulls last, member_id desc) = 1
