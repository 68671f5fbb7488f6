with findings as (
    select
        count(*) as raw_lines,
        count(distinct branch_code) as branch_spellings,
        count(*) filter (txn_type = 'VOID') as void_lines,
        count(*) filter (txn_type = 'REFUND') as refund_lines,
        count(*) filter (cashier = 'TEST') as test_lines,
        count(*) filter (item_code is null or item_code not in (select item_code from item_master))
            as unlisted_item_lines,
        count(distinct [txn_id, line_no]) as unique_lines,
        raw_lines - unique_lines as duplicate_lines,
        count(distinct [
            txn_id, line_no, txn_datetime, branch_code, cashier, item_code,
            qty, unit_price_incl, discount_incl, payment_type, txn_type
        ]) as distinct_rows,
        (select count(*) from (select item_code from item_master group by all having count(*) > 1))
            as repeated_item_codes,
        (select count(distinct category) from item_master) as category_spellings,
        (select count(*) from item_master where regexp_matches(description, '^ | $')) as padded_descriptions,
        (select count(*) from typed_ledger_lines where amount_excl < 0) as negative_ledger_lines,
        (select count(*) from budget_wide) as budget_rows,
        (select len([*columns(*)]) - 2 from (select max(columns(*)) from budget_wide)) as budget_month_columns
    from pos_sales
)
select * from findings unpivot (value for finding in (columns(*)))
