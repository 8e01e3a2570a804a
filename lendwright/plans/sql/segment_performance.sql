with segments as (
    select *, date_trunc('quarter', snapshot_date)::date as quarter_start, (model_predictions >= 0.5)::int as flagged,
        (customer_id in (select customer_id from gold_click_features))::int as has_clickstream
    from score_label_pairs
),
ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mid_rank
    from segments
    window rising as (partition by model_name, quarter_start, has_clickstream order by model_predictions)
)
select model_name, quarter_start, has_clickstream, count(*) as pair_count, avg(label) as bad_rate,
    avg(model_predictions::double) as mean_score,
    (avg(mid_rank) filter (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) as roc_auc,
    5 * sum(flagged * label) / greatest(sum(4 * label + flagged), 1) as f2_score
from ranked
group by all
