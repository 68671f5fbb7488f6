with years as (
    select fiscal_year, min(date) as first_day, max(date) as last_day from dim_date where is_to_date group by all
),
classes as (
    select
        fiscal_year,
        case
            when open_date is null then 'unknown'
            when close_date < last_day then 'closed'
            when open_date > first_day - interval 1 year then 'opened'
            else 'like_for_like'
        end as branch_class,
        count(distinct branch_code) as branch_count,
        sum(sales) as net,
        coalesce(sum(sales_ly), 0) as net_ly,
        count(sales_ly) as earlier_months
    from branch_months join years using (fiscal_year) left join dim_branch using (branch_code)
    where has_sales or sales_ly is not null
    group by fiscal_year, branch_class
)
select
    fiscal_year, branch_class, branch_count,
    {cents:net} as sales,
    {cents:net_ly} as sales_ly,
    {cents:net - net_ly} as sales_change,
    {percent:net - net_ly; sum(net_ly) over (partition by fiscal_year)} as contribution_pct
from classes
qualify sum(earlier_months) over (partition by fiscal_year) > 0
