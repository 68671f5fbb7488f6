with points as (
    select
        item_code,
        sum(gross_incl) / sum(qty) as price,
        sum(qty) / sum(sum(qty)) over (partition by week_start) as share
    from calendar_lines
    where txn_type = 'SALE' and qty > 0 and unit_price_incl > 0
    group by item_code, week_start
)
select
    item_code,
    count(*) as weeks,
    if(round(max(price) / min(price), 12) > 1.01, regr_slope(ln(share), ln(price)), null) as elasticity,
    if(elasticity is null, null, regr_intercept(ln(share), ln(price))) as intercept
from points
group by item_code
having count(*) >= 8
