with pairs as (
    select a.feature as feature_a, b.feature as feature_b, a.value + 0 * b.value as x, b.value + 0 * a.value as y
    from labelled_numbers as a join labelled_numbers as b using (row_no, period_name)
    where period_name = 'development' and a.feature < b.feature
)
select feature_a, feature_b, count(x) as pair_rows,
    if(min(x) < max(x) and min(y) < max(y), round(corr(x, y), 6), null) as correlation
from pairs
group by feature_a, feature_b
