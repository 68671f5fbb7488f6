with periods as (
    select grain, min(date) as period_start, max(date) as period_end
    from (
        select
            date,
            unnest(['year', 'quarter', 'month']) as grain,
            unnest([fiscal_year, fiscal_year || fiscal_quarter, month_label]) as label
        from dim_date
        where is_to_date
    )
    group by grain, label
),
comparable as (
    select grain, period_start, branch_code, true as is_lfl
    from periods join dim_branch
        on open_date <= period_start - interval 1 year and coalesce(close_date, period_end) >= period_end
),
days as (
    select branch_code, txn_date, sum(net_incl) as net from calendar_lines group by all
),
spans as (
    select grain, period_start, branch_code, net, null as net_ly
    from periods join days on txn_date between period_start and period_end
    union all
    select grain, period_start, branch_code, 0, net
    from periods join days on txn_date between period_start - interval 1 year and period_end - interval 1 year
)
select
    grain, period_start, period_end,
    (select count(*) from comparable c where (c.grain, c.period_start) = (p.grain, p.period_start)) as lfl_stores,
    {cents:coalesce(sum(net) filter (is_lfl), 0)} as lfl_sales,
    {cents:sum(net_ly) filter (is_lfl)} as lfl_sales_ly,
    {change:sum(net) filter (is_lfl); sum(net_ly) filter (is_lfl)} as lfl_growth_pct,
    {change:sum(net); sum(net_ly)} as total_growth_pct
from periods p
left join spans using (grain, period_start)
left join comparable using (grain, period_start, branch_code)
group by grain, period_start, period_end
