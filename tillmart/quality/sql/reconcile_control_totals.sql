select
    period,
    p.sales,
    {amount:net_sales_excl_vat} as finance_sales,
    (p.sales - finance_sales)::decimal(18, 2) as sales_diff,
    p.gross_profit,
    {amount:f.gross_profit} as finance_gross_profit,
    (p.gross_profit - finance_gross_profit)::decimal(18, 2) as gp_diff,
    p.ebitda,
    {amount:f.ebitda} as finance_ebitda,
    (p.ebitda - finance_ebitda)::decimal(18, 2) as ebitda_diff,
    coalesce(sales_diff = 0 and gp_diff = 0 and ebitda_diff = 0, false) as is_tied
from finance_control_totals f left join pnl_by_fiscal_year p on fiscal_year = {code:period}[:4]
