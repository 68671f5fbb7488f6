with listings as (
    select
        {code:item_code} as item_code,
        {text:description} as description,
        upper({text:category}[1]) || lower({text:category}[2:]) as category,
        {amount:list_price_incl} as list_price_incl,
        {text:active} in ('Y', 'y') as is_active
    from item_master
),
charged as (
    select distinct on (item_code) item_code, unit_price_incl
    from stg_sales
    where txn_type = 'SALE'
    order by item_code, txn_ts desc, unit_price_incl desc
)
select distinct on (item_code) listings.*
from listings left join charged using (item_code)
where item_code is not null
order by item_code, list_price_incl <> unit_price_incl, description, category, list_price_incl, is_active
