with members as (
    select
        m.*, fiscal_half, fiscal_quarter,
        unnest(['group', 'region', 'ownership', 'branch']) as level,
        unnest(['All', coalesce(region, 'Unknown'), coalesce(ownership, 'Unknown'), m.branch_code]) as member
    from branch_months m
    join dim_date on date = m.month_start
    left join dim_branch using (branch_code)
    where has_sales or has_opex
)
select
    level, member, fiscal_year, period,
    {cents:sum(m.sales)} as sales,
    {cents:sum(gp)} as gross_profit,
    {cents:sum(m.opex)} as opex,
    {cents:sum(m.ebitda)} as ebitda,
    {percent:sum(gp); sum(m.sales)} as gp_pct,
    {percent:sum(m.ebitda); sum(m.sales)} as ebitda_pct
from (select *, unnest(['FY', fiscal_half, fiscal_quarter]) as period from members) m
group by level, member, fiscal_year, period
