with months as (
    select unnest(generate_series(min(month_start), max(month_start), interval 1 month))::date as month_start
    from calendar_lines
)
select branch_code, month_start, unnest(['sales', 'ledger']) as missing
from dim_branch join months on open_date <= last_day(month_start) and (is_open or close_date >= month_start)
except
select branch_code, month_start, 'sales' from calendar_lines
except
select branch_code, month_start, 'ledger' from fact_opex
