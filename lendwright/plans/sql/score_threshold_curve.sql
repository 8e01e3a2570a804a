with counts as (
    select distinct model_name, model_predictions as threshold,
        (sum(label) over falling)::bigint as true_positives, (sum(1 - label) over falling)::bigint as false_positives,
        sum(label) over (partition by model_name) as bad, sum(1 - label) over (partition by model_name) as good
    from score_label_pairs
    window falling as (partition by model_name order by model_predictions desc)
)
select model_name, threshold, true_positives, false_positives,
    true_positives / nullif(bad, 0) as true_positive_rate,
    false_positives / nullif(good, 0) as false_positive_rate,
    true_positives / (true_positives + false_positives) as precision_rate,
    5 * true_positives / (4 * bad + true_positives + false_positives) as f2_score,
    row_number() over (partition by model_name order by f2_score desc, threshold desc) = 1 as is_best
from counts
