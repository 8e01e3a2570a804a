with ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mid_rank, label = 1 and value is not null as bad
    from labelled_numbers
    window rising as (partition by feature, period_name order by value nulls last)
)
select feature, period_name, count(value) as value_count, count(*) filter (bad) as bad_rows,
    (avg(mid_rank) filter (bad) - (bad_rows + 1) / 2) / nullif(value_count - bad_rows, 0) as roc_auc
from ranked
group by feature, period_name
