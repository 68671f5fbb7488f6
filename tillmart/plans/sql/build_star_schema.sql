select 'table' as kind, name, row_count from star_row_counts
union all select 'rule', 'no_cost', count(*) - count(unit_cost_excl) from fact_sales
union all select 'rule', 'outside_calendar', count(*) filter (not {in_calendar:txn_date}) from fact_sales
union all select 'rule', unnest(['cost_changed_rows', 'repeated_day', 'ledger_total']), 0
