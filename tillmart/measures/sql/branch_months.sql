-- Every monthly measure per branch, at 1.15 times its amount, and which facts have rows there.
with sold as (
    select
        branch_code, month_start, sum(gross_incl) as gross, sum(discount_incl) as discount,
        sum(net_incl) as sales, sum(cost_incl) as cost, sum(profit_incl) as gp
    from calendar_lines
    group by all
),
spent as (
    select
        branch_code, month_start,
        1.15 * sum(amount_excl) as opex, 1.15 * sum(amount_excl) filter (account_code = '6000') as labour
    from operating_costs
    group by all
),
planned as (
    select
        branch_code, month_start, count(*) as budget_rows,
        1.15 * sum(budget_amount) filter (measure = 'Sales excl VAT') as budget_sales,
        1.15 * sum(budget_amount) filter (measure = 'Gross profit') as budget_gp
    from fact_budget
    where measure in ('Sales excl VAT', 'Gross profit') and {in_calendar:month_start}
    group by all
),
earlier as (
    select
        branch_code, (month_start + interval 1 year)::date as month_start,
        sum(net_incl) as sales_ly, coalesce(sum(profit_incl), 0) as gp_ly
    from calendar_lines
    where txn_date + interval 1 year <= (select last_day from last_sale)
    group by all
)
select
    branch_code, month_start, {fiscal_year:month_start} as fiscal_year,
    sold.sales is not null as has_sales, spent.opex is not null as has_opex, budget_rows is not null as has_budget,
    coalesce(gross, 0) as gross, coalesce(discount, 0) as discount, coalesce(sales, 0) as sales,
    coalesce(cost, 0) as cost, coalesce(gp, 0) as gp, coalesce(opex, 0) as opex, coalesce(labour, 0) as labour,
    coalesce(sold.gp, 0) - coalesce(spent.opex, 0) as ebitda,
    budget_sales, budget_gp, sales_ly, gp_ly
from sold
full join spent using (branch_code, month_start)
full join planned using (branch_code, month_start)
full join earlier using (branch_code, month_start)
