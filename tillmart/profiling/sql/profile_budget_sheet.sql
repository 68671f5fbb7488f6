select
    month_column,
    count({amount:cell}) as readable_cells,
    count(*) - count({text:cell}) as blank_cells,
    count(*) - readable_cells - blank_cells as unreadable_cells
from budget_wide unpivot include nulls (cell for month_column in (columns('^..._[0-9][0-9]$')))
group by month_column
