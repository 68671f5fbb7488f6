with listings as (
    select
        {branch:branch_code} as branch_code,
        {text:branch_name} as branch_name,
        {text:region} as region,
        {text:ownership} as ownership,
        {date:open_date} as open_date,
        {date:close_date} as close_date,
        {integer:tills} as tills
    from branches
)
select distinct on (branch_code) *, close_date is null as is_open
from listings
where branch_code is not null
order by branch_code, branch_name, region, ownership, open_date, close_date, tills
