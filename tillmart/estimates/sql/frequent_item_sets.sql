-- Sets grow one item at a time, in ascending order, in the baskets that hold them.
with recursive contents as (
    select distinct txn_id, item_code from calendar_lines where txn_type = 'SALE'
),
size as (
    select count(distinct txn_id) as n, greatest(5, 0.0005 * n) as threshold from contents
),
singles as (
    select txn_id, item_code, count(*) over (partition by item_code) / (select n from size) as share
    from contents
    qualify count(*) over (partition by item_code) >= (select threshold from size)
),
held as (
    select txn_id, [item_code] as items, share as chance from singles
    union all
    select txn_id, list_append(items, item_code), chance * share
    from held join singles using (txn_id)
    where item_code > items[-1]
    qualify count(*) over (partition by items, item_code) >= (select threshold from size)
)
select
    array_to_string(items, '|') as item_set,
    len(items)::integer as set_size,
    count(*) as baskets,
    100 * count(*) / (select n from size) as support_pct,
    count(*) / (select n from size) / any_value(chance) as lift
from held
where len(items) > 1
group by items
