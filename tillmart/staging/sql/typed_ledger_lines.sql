-- Every raw ledger line, typed, with the reason for which it is rejected, if any.
select
    *,
    case
        when month_start is null then 'bad_period'
        when branch_code is null or account_code is null then 'blank_code'
        when amount_excl is null then 'bad_number'
    end as reason
from (
    select
        line as raw,
        {branch:branch_code} as branch_code,
        {period:period} as month_start,
        {text:account_code} as account_code,
        {amount:amount_excl} as amount_excl
    from gl_opex_monthly line
)
