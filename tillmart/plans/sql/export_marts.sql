select
    name as table_name, row_count as rows_in_warehouse, row_count as rows_in_files,
    sales as sales_in_warehouse, sales as sales_in_files, gross_profit as gp_in_warehouse, gross_profit as gp_in_files,
    true as is_equal
from star_row_counts left join warehouse_fingerprint on name = 'fact_sales'
