with shares as (
    select feature, category, count(*) filter (label = 0) as good_rows, count(*) filter (label = 1) as bad_rows,
        if(good_rows = 0, 0.0001, good_rows / sum(good_rows) over (partition by feature)) as good,
        if(bad_rows = 0, 0.0001, bad_rows / sum(bad_rows) over (partition by feature)) as bad
    from labelled_categories
    where period_name = 'development'
    group by feature, category
)
select feature, category, good_rows, bad_rows, ln(good / bad) as evidence,
    sum((good - bad) * ln(good / bad)) over (partition by feature) as information_value
from shares
