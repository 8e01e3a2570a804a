-- Every input of every model for each store row, as it is and under a clickstream outage.
with inputs as (
    select *, unnest([false, true]) as outage
    from (select model_name, unnest(inputs, recursive := true) from model_bank)
),
numbers as (
    select *,
        case
            when outage and starts_with(feature, 'fe_') then null
            when outage and feature in ('has_clickstream', 'clickstream_days') then 0
            else value
        end as known
    from inputs join store_numbers using (feature)
)
select model_name, row_no, outage, input_no, feature, category, weight,
    (coalesce(known, fill) - center) / spread as value
from numbers
union all
select model_name, row_no, outage, input_no, feature, inputs.category, weight,
    coalesce(inputs.category = store.category, false)::double
from inputs join store_categories as store using (feature)
