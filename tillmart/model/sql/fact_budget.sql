select
    {branch:branch} as branch_code,
    strptime(header, '%b_%y')::date as month_start,
    {text:measure} as measure,
    {amount:cell} as budget_amount
from budget_wide unpivot (cell for header in (columns('^..._[0-9][0-9]$')))
where branch_code is not null and {text:measure} is not null and {text:cell} is not null
