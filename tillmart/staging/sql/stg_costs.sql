with changes as (
    select {code:item_code} as item, {date:effective_from} as day, max({amount:unit_cost_excl}) as cost
    from item_cost_history
    group by item, day
    having item is not null and day is not null and cost is not null
)
select
    own.item as item_code,
    own.day as effective_from,
    coalesce(min(later.day), date '9999-12-31') as effective_to,
    own.cost as unit_cost_excl
from changes own
left join changes later on later.item = own.item and later.day > own.day
group by own.item, own.day, own.cost
