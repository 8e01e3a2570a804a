with sides as (
    select model_name, snapshot_date,
        any_value(model_predictions::double) filter (not outage) as score,
        any_value(model_predictions::double) filter (outage) as outage_score
    from store_scores
    group by model_name, snapshot_date, row_no
)
select model_name, snapshot_date, count(*) as scored_rows, avg(score) as mean_score,
    avg(outage_score) as outage_mean_score, avg(abs(score - outage_score)) as mean_abs_change,
    count(*) filter ((score >= 0.5) != (outage_score >= 0.5)) as flipped_rows
from sides
group by all
