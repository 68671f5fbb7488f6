select row_number() over (order by count(*), cashier nulls last)::integer as rarity_rank,
    cashier, count(*) as line_count
from pos_sales
group by cashier
qualify rarity_rank <= 5
