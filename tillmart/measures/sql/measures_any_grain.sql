-- All measures by fiscal quarter and region.
with quarters as (
    select fiscal_year, fiscal_quarter, min(date) as first_day, max(date) filter (is_to_date) as last_day
    from dim_date
    group by all
),
comparable as (
    select fiscal_year, fiscal_quarter, branch_code, region as store_region, true as is_lfl
    from quarters join dim_branch
        on open_date + interval 1 year <= first_day and coalesce(close_date, last_day) >= last_day
),
monthly as (
    select
        fiscal_year, fiscal_quarter, region, gross, discount, sales, cost, gp, opex, labour, ebitda,
        budget_sales, budget_gp, sales_ly, gp_ly, if(is_lfl, sales, null) as lfl, if(is_lfl, sales_ly, null) as lfl_ly
    from branch_months
    join (select date as month_start, fiscal_quarter from dim_date) using (month_start)
    left join dim_branch using (branch_code)
    left join comparable using (fiscal_year, fiscal_quarter, branch_code)
),
lines as (
    select
        fiscal_year, fiscal_quarter, region, if(fate = 'sale', qty, 0) as qty, if(fate = 'void', net_incl, 0) as voided,
        if(txn_type = 'SALE', txn_id, null) as ticket, category
    from judged_till_rows
    join dim_date on date = txn_date
    left join dim_branch using (branch_code)
    left join dim_item using (item_code)
    where fate in ('sale', 'void')
),
cells as (
    select
        fiscal_year, fiscal_quarter, region,
        coalesce(sum(columns('^(gross|discount|sales|cost|gp|opex|labour|ebitda|lfl|qty|voided)$')), 0),
        sum(columns('^(budget_.*|.*_ly)$')),
        count(distinct ticket) as tickets,
        count(distinct ticket) filter (category = 'Drinks') as drink_tickets
    from (select * from monthly union all by name select * from lines)
    group by all
)
select
    fiscal_year, fiscal_quarter, region,
    {cents:c.sales} as sales,
    {cents:cost} as cost_of_sales,
    {cents:gp} as gross_profit,
    {percent:gp; c.sales} as gp_pct,
    {cents:c.opex} as opex,
    {cents:c.ebitda} as ebitda,
    {cents:c.budget_sales} as budget_sales,
    {cents:c.budget_gp} as budget_gp,
    {change:c.sales; c.budget_sales} as sales_vs_budget_pct,
    {change:gp; c.budget_gp} as gp_vs_budget_pct,
    {cents:c.sales_ly} as sales_ly,
    {cents:c.gp_ly} as gp_ly,
    {change:c.sales; c.sales_ly} as sales_growth_pct,
    {percent:c.gp_ly; c.sales_ly} as gp_pct_ly,
    tickets as transactions,
    {exact:c.sales} / nullif(tickets, 0) as avg_ticket,
    {percent:discount; gross} as discount_pct,
    {cents:voided} as void_value,
    {percent:voided; c.sales} as void_pct,
    {percent:labour; c.sales} as labour_pct,
    {percent:drink_tickets; tickets} as drink_attach_pct,
    {percent:c.ebitda; c.sales} as ebitda_pct,
    (
        select count(*) from comparable s
        where (s.fiscal_year, s.fiscal_quarter) = (c.fiscal_year, c.fiscal_quarter)
            and store_region is not distinct from c.region
    ) as lfl_stores,
    {cents:lfl} as lfl_sales,
    {cents:lfl_ly} as lfl_sales_ly,
    {change:lfl; lfl_ly} as lfl_growth_pct,
    {percent:c.opex; c.sales} as opex_pct,
    qty::bigint as units,
    {exact:gross} / nullif(qty, 0) as avg_selling_price,
    {exact:cost} / nullif(qty, 0) as avg_unit_cost,
    {percent:c.sales; c.sales} as sales_mix_pct
from cells c
