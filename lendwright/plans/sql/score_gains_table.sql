with ranked as (
    select *,
        (1 + 10 * (rank() over (partition by model_name order by model_predictions desc) - 1)
            // count(*) over (partition by model_name))::int as decile
    from score_label_pairs
)
select model_name, decile, count(*) as pair_count, sum(label)::bigint as bad_pairs, avg(label) as bad_rate,
    min(model_predictions) as min_score, max(model_predictions) as max_score,
    sum(sum(label)) over so_far / nullif(sum(sum(label)) over whole, 0) as bad_caught,
    sum(sum(1 - label)) over so_far / nullif(sum(sum(1 - label)) over whole, 0) as good_caught
from ranked
group by model_name, decile
window whole as (partition by model_name), so_far as (partition by model_name order by decile)
