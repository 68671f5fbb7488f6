with lines as (
    select 'fact_sales' as fact_name, branch_code, item_code, txn_date as day from fact_sales
    union all by name
    select 'fact_voids' as fact_name, branch_code, item_code, txn_date as day from fact_voids
    union all by name
    select 'fact_opex' as fact_name, branch_code, account_code, month_start as day from fact_opex
    union all by name
    select 'fact_budget' as fact_name, branch_code, month_start as day from fact_budget
),
orphans as (
    select fact_name, 'dim_branch' as dimension_name, branch_code as missing_value
    from lines where branch_code not in (select branch_code from dim_branch)
    union all
    select fact_name, 'dim_item', item_code from lines where item_code not in (select item_code from dim_item)
    union all
    select fact_name, 'dim_account', account_code
    from lines where account_code not in (select account_code from dim_account)
    union all
    select fact_name, 'dim_date', day::varchar from lines where not {in_calendar:day}
)
select *, count(*) as fact_rows from orphans where missing_value is not null group by all
