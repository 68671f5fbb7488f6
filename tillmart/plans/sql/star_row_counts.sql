select 'fact_sales' as name, count(*) as row_count from fact_sales
union all select 'fact_voids', count(*) from fact_voids
union all select 'fact_opex', count(*) from fact_opex
union all select 'fact_budget', count(*) from fact_budget
union all select 'dim_date', count(*) from dim_date
union all select 'dim_branch', count(*) from dim_branch
union all select 'dim_item', count(*) from dim_item
union all select 'dim_account', count(*) from dim_account
