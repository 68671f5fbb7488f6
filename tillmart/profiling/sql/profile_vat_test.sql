select
    period,
    net::decimal(18, 2) as pos_as_is,
    {cents:net} as pos_less_vat,
    {amount:net_sales_excl_vat} as finance_sales,
    abs(pos_less_vat - finance_sales) < abs(pos_as_is - finance_sales) as includes_vat
from finance_control_totals
left join (select fiscal_year, sum(net_incl) as net from calendar_lines group by all)
    on fiscal_year = {code:period}[:4]
