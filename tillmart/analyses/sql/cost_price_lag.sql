with day_prices as (
    select distinct on (item_code, txn_date) item_code, txn_date, unit_price_incl as price
    from (select item_code, txn_date, unit_price_incl, count(*) as n
        from calendar_lines where txn_type = 'SALE' group by all)
    order by item_code, txn_date, n desc, price desc
),
rises as (
    select
        own.item_code, own.effective_from as cost_date, prior.unit_cost_excl as old_cost,
            own.unit_cost_excl as new_cost,
        (
            select max_by(price, txn_date) from day_prices d
            where d.item_code = own.item_code and txn_date < own.effective_from
        ) as old_price
    from stg_costs own
    join stg_costs prior on prior.item_code = own.item_code and prior.effective_to = own.effective_from
    where own.unit_cost_excl > prior.unit_cost_excl
)
select
    rises.*, min(txn_date) as price_date, min_by(price, txn_date) as new_price,
    min(txn_date - cost_date)::integer as lag_days
from rises left join day_prices d on d.item_code = rises.item_code and txn_date >= cost_date and price > old_price
group by all
