with periods as (
    select *, (model_predictions > 0.5)::int as flagged,
        case
            when snapshot_date >= date '2024-09-01' then 'live'
            when snapshot_date >= date '2024-04-01' then 'oot'
            when snapshot_date >= date '2023-01-01' then 'development'
            else 'earlier'
        end as period_name
    from score_label_pairs
),
ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mid_rank
    from periods
    window rising as (partition by model_name, period_name order by model_predictions)
),
quality as (
    select model_name, period_name,
        (avg(mid_rank) filter (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) as auc,
        round((2 * auc - 1)::decimal(18, 12), 3)::double as gini,
        round((5 * sum(flagged * label) / greatest(sum(4 * label + flagged), 1))::decimal(18, 12), 4)::double as f2
    from ranked
    group by model_name, period_name
)
select model_name,
    per['development'].auc as development_auc, per['oot'].auc as oot_auc, per['live'].auc as live_auc,
    per['development'].gini as development_gini, per['oot'].gini as oot_gini, per['live'].gini as live_gini,
    per['development'].f2 as development_f2, per['oot'].f2 as oot_f2, per['live'].f2 as live_f2
from (select model_name, map(list(period_name), list(quality)) as per from quality group by model_name)
