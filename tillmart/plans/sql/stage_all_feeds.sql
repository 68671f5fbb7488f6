with members as (
    select 'table' as kind, if(fate = 'sale', 'stg_sales', 'stg_voids') as name
    from judged_till_rows where fate in ('sale', 'void')
    union all select 'table', 'stg_branches' from dim_branch
    union all select 'table', 'stg_items' from dim_item
    union all select 'table', 'stg_costs' from stg_costs
    union all select 'table', 'stg_accounts' from dim_account
    union all select 'table', 'stg_gl' from stg_gl
    union all select 'table', 'stg_budget' from fact_budget
    union all select 'rule', 'rejected_pos' from pos_rejects
    union all select 'rule', 'rejected_ledger' from ledger_rejects
    union all select 'rule', 'unknown_branch' from stg_sales
        where branch_code not in (select branch_code from dim_branch)
    union all select 'rule', 'unknown_item' from stg_sales where item_code not in (select item_code from dim_item)
    union all select 'rule', 'unknown_account' from stg_gl
        where account_code not in (select account_code from dim_account)
    union all select 'rule', 'budget_months' from budget_month_mismatches
    union all select 'rule', 'empty_budget' from fact_budget where budget_amount is null
),
listed as (
    select 'table' as kind,
        'stg_' || unnest(['sales', 'voids', 'branches', 'items', 'costs', 'accounts', 'gl', 'budget']) as name
    union all
    select 'rule', unnest([
        'rejected_pos', 'rejected_ledger', 'repeated_sales_key', 'repeated_item_key',
        'unknown_branch', 'unknown_item', 'unknown_account', 'budget_months', 'empty_budget'
    ])
)
select kind, name, count(members.name) as row_count from listed left join members using (kind, name) group by all
