select
    *,
    count(*) over (partition by item_code) as listings,
    (select count(*) from pos_sales p where p.item_code = i.item_code) as line_count
from item_master i
qualify listings > 1
