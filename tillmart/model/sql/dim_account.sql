with listings as (
    select {text:account_code} as account_code, {text:account_name} as account_name, {text:pl_group} as pl_group
    from gl_accounts
)
select distinct on (account_code) *, pl_group = 'Operating expenses' as is_in_ebitda
from listings
where account_code is not null
order by account_code, account_name, pl_group
