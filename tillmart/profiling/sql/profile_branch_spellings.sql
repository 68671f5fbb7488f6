select
    concat('[', branch_code, ']') as spelling,
    {branch:branch_code} as clean_code,
    count(*) as line_count,
    count(*) over (partition by clean_code) as spelling_count,
    branch_code in (select branch_code from branches) as matches_raw,
    coalesce(clean_code in (select branch_code from dim_branch), false) as matches_clean
from pos_sales
where branch_code is not null
group by branch_code
