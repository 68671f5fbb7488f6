-- What profile_columns gives, with the true number of different values in place of the estimate.
with cells as (
    select 'pos_sales' as table_name, column_name, cell
    from pos_sales unpivot include nulls (cell for column_name in (columns(* exclude (source_file, loaded_at))))
    union all
    select 'gl_opex_monthly', column_name, cell
    from gl_opex_monthly unpivot include nulls (cell for column_name in (columns(*)))
)
select
    table_name, column_name,
    count(*) as row_count,
    count(*) - count(cell) as null_count,
    count(*) filter (regexp_full_match(cell, ' *')) as blank_count,
    count(*) filter (regexp_matches(cell, '^ | $')) as padded_count,
    min(length(cell))::integer as min_length,
    max(length(cell))::integer as max_length,
    count(distinct cell) as distinct_values
from cells
group by table_name, column_name
