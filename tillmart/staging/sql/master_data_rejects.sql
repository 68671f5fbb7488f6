-- Every judged cell: where it is, what it holds, whether it can be read, and its part in its row.
with cells (table_name, row_code, row_label, column_name, raw_value, is_faulty, part) as (
    select 'branches', branch_code, branch_name,
        unnest(['branch_code', 'open_date', 'close_date', 'tills']),
        unnest([branch_code, open_date, close_date, tills]),
        unnest([
            {branch:branch_code} is null, {date:open_date} is null, {date:close_date} is null, {integer:tills} is null
        ]),
        unnest(['key', 'value', 'optional', 'value'])
    from branches
    union all
    select 'item_master', item_code, description,
        unnest(['item_code', 'list_price_incl']), unnest([item_code, list_price_incl]),
        unnest([{text:item_code} is null, {amount:list_price_incl} is null]), unnest(['key', 'value'])
    from item_master
    union all
    select 'item_cost_history', item_code, effective_from,
        unnest(['item_code', 'effective_from', 'unit_cost_excl']), unnest([item_code, effective_from, unit_cost_excl]),
        unnest([{text:item_code} is null, {date:effective_from} is null, {amount:unit_cost_excl} is null]),
        unnest(['key', 'needed', 'needed'])
    from item_cost_history
    union all
    select 'gl_accounts', account_code, account_name, 'account_code', account_code, {text:account_code} is null, 'key'
    from gl_accounts
    union all
    select 'budget_wide', branch, measure, unnest(['branch', 'measure']), unnest([branch, measure]),
        unnest([{branch:branch} is null, {text:measure} is null]), 'key'
    from budget_wide
    union all
    select 'budget_wide', branch, measure, header, cell, {amount:cell} is null, 'optional'
    from budget_wide unpivot (cell for header in (columns('^..._[0-9][0-9]$')))
    union all
    select 'finance_control_totals', period, label, header, cell, {amount:cell} is null, 'value'
    from (select *, net_sales_excl_vat as label from finance_control_totals)
        unpivot include nulls (cell for header in (net_sales_excl_vat, gross_profit, ebitda))
)
select
    table_name, row_code, row_label, column_name, raw_value,
    if(part = 'key' or {text:raw_value} is null, 'blank', 'unreadable') as reason,
    part in ('key', 'needed') as drops_row
from cells
where is_faulty and not (part = 'optional' and reason = 'blank')
