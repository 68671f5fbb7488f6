select
    'discount' as alert, branch_code, week_start as period_start,
    {percent:sum(discount_incl); sum(gross_incl)} as value_pct, 2 as limit_pct
from calendar_lines
group by branch_code, week_start
having sum(gross_incl) > 0 and sum(discount_incl) > 0.02 * sum(gross_incl)
union all
select 'labour', branch_code, month_start, {percent:labour; sales}, 25
from branch_months
where sales > 0 and labour > 0.25 * sales
