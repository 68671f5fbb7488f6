-- The bad rows of each of the sixteen checks, from a list with a row for every finding.
with findings as (
    select 1 as check_no, count(*) - 1 as n from fact_sales group by txn_id, line_no
    union all select 2, count(*) - 1 from fact_opex group by branch_code, month_start, account_code
    union all select 3, count(*) - 1 from fact_budget group by branch_code, month_start, measure
    union all select 4, count(*) - 1 from dim_date group by date
    union all select 4, count(*) - 1 from dim_branch group by branch_code
    union all select 4, count(*) - 1 from dim_item group by item_code
    union all select 4, count(*) - 1 from dim_account group by account_code
    union all select if(fact_name in ('fact_sales', 'fact_voids'), 5, 6), fact_rows from orphan_codes
    union all select 7, 1 - max(coalesce(cashier = 'TEST', false)::integer)
        from typed_till_rows group by raw.txn_id, raw.line_no
    union all select 7, -1 from judged_till_rows where fate in ('sale', 'void')
    union all select 8, 1 from typed_ledger_lines where reason is not null having sum(amount_excl) <> 0
    union all select 10, 1 from fact_budget where budget_amount is null
    union all select case rule when 'no_cost' then 9 when 'wrong_sign' then 12 else 14 end, 1 from sales_rule_violations
    union all select 15, 1 from missing_branch_months
    union all select 16, 1 from reconcile_control_totals where not is_tied
    union all select unnest(range(1, 17)), 0
)
select check_no::integer as check_no, abs(sum(n))::bigint as bad_rows, if(sum(n) = 0, 'PASS', 'FAIL') as status
from findings
group by 1
