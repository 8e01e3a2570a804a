with filled as (
    select feature, coalesce(value, fill_value) as value
    from labelled_numbers left join fit_imputation using (feature)
    where period_name = 'development' and feature not in ('snapshot_month', 'snapshot_quarter', 'has_clickstream')
)
select feature, count(value) as value_count, avg(value) as center,
    if(min(value) = max(value), 1, stddev_pop(value)) as spread
from filled
group by feature
