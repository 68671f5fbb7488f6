select
    raw.account_code as account_code, account_name, pl_group,
    count(*) as line_count,
    count(*) - count(amount_excl) as unreadable_lines,
    coalesce(sum(amount_excl), 0)::decimal(18, 2) as total,
    count(*) filter (amount_excl < 0) as negative_lines,
    sum(least(amount_excl, 0))::decimal(18, 2) as negative_total,
    strftime(min(month_start), '%Y/%m') as first_period,
    strftime(max(month_start), '%Y/%m') as last_period
from typed_ledger_lines left join gl_accounts on gl_accounts.account_code = raw.account_code
group by 1, 2, 3
