with facts as (
    select line.*, category from calendar_till_lines line left join dim_item using (item_code)
    union all by name
    select fiscal_year, branch_code, 1.15 * amount_excl as wages from operating_costs where account_code = '6000'
)
select
    fiscal_year, level, member,
    count(distinct txn_id) filter (txn_type = 'SALE') as transactions,
    {exact:sum(net_incl)} / nullif(transactions, 0) as avg_ticket,
    {percent:sum(discount_incl); sum(gross_incl)} as discount_pct,
    {percent:sum(void_incl); sum(net_incl)} as void_pct,
    {percent:count(distinct txn_id) filter (txn_type = 'SALE' and category = 'Drinks'); transactions}
        as drink_attach_pct,
    {percent:coalesce(sum(wages), 0); sum(net_incl)} as labour_pct
from (
    select
        facts.*,
        unnest(['group', 'region', 'branch']) as level,
        unnest(['All', coalesce(region, 'Unknown'), facts.branch_code]) as member
    from facts left join dim_branch using (branch_code)
)
group by fiscal_year, level, member
having count(txn_id) > 0
