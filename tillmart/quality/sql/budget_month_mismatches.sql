with budgeted as (
    select branch_code, month_start, count(*) as budget_rows from fact_budget group by all
),
trading as (
    select branch_code, month_start, 'not_budgeted' as problem
    from dim_branch
    join (select distinct month_start from budgeted)
        on open_date <= last_day(month_start) and (is_open or close_date >= month_start)
)
select branch_code, month_start, coalesce(problem, 'not_open') as problem, coalesce(budget_rows, 0) as budget_rows
from trading full join budgeted using (branch_code, month_start)
where (trading.problem is null) = (budgeted.budget_rows is not distinct from 2)
