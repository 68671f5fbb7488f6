with closed as (
    select branch_code, close_date, make_date(year(close_date - interval 2 month), 3, 1) as march
    from dim_branch
    where close_date between date '2024-03-01' and (select last_day from last_sale)
),
months as (
    select
        *,
        month_start between march and close_date as is_final,
        (has_sales or has_opex) and month_start + interval 1 year between march and close_date as is_year_before,
        (has_sales or has_opex) and month_start between march - interval 1 year and march - 1 as is_prior_year
    from closed left join branch_months using (branch_code)
)
select
    branch_code, close_date,
    {cents:coalesce(sum(sales) filter (is_final), 0)} as final_sales,
    {cents:sum(sales) filter (is_year_before)} as sales_ly,
    {change:coalesce(sum(sales) filter (is_final), 0); sum(sales) filter (is_year_before)} as sales_growth_pct,
    {cents:coalesce(sum(ebitda) filter (is_final), 0)} as final_ebitda,
    {cents:sum(ebitda) filter (is_prior_year)} as prior_year_ebitda,
    count(*) filter (is_final and ebitda < 0) as loss_months,
    count(budget_sales) filter (month_start <= close_date) as budgeted_months,
    count(*) filter (month_start <= close_date and sales < budget_sales) as missed_months
from months
group by branch_code, close_date
