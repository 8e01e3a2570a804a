with months as (
    select distinct model_name, snapshot_date,
        bool_or(snapshot_date between date '2023-01-01' and date '2024-03-01') over (partition by model_name)
            as has_reference
    from model_scores
    where model_predictions is not null
),
ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mid_rank, (model_predictions >= 0.5)::int as flagged
    from score_label_pairs
    window rising as (partition by model_name, snapshot_date order by model_predictions)
),
quality as (
    select model_name, snapshot_date,
        (avg(mid_rank) filter (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) as roc_auc,
        5 * sum(flagged * label) / greatest(sum(4 * label + flagged), 1) as f2_score
    from ranked
    group by all
),
stability as (
    select model_name, snapshot_date, sum(psi_term) as psi from psi_bins group by all
)
select model_name, snapshot_date, roc_auc, f2_score, if(has_reference, coalesce(psi, 0), null) as psi
from months left join quality using (model_name, snapshot_date) left join stability using (model_name, snapshot_date)
