with findings as (
    select 'not_listed' as issue, item_code as subject
    from pos_sales where item_code is not null and item_code not in (select item_code from item_master)
    union all
    select 'repeated', item_code from item_master qualify count(*) over (partition by item_code) > 1
    union all
    select 'never_sold', item_code from item_master anti join pos_sales using (item_code)
    union all
    select 'inactive', item_code from item_master where active is distinct from 'Y'
    union all
    select 'padded_description', item_code from item_master where regexp_matches(description, '^ | $')
    union all
    select 'category_spelling', category
    from item_master qualify count(distinct category) over (partition by lower(trim(category, ' '))) > 1
)
select issue, subject, count(*) as row_count from findings group by all
