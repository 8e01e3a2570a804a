with decisions as (
    select model_name, customer_id, snapshot_date, max(model_predictions) >= 0.5 as flagged, max(label) as label
    from score_label_pairs
    group by all
)
select a.model_name as model_a, b.model_name as model_b, a.flagged as flagged_a, b.flagged as flagged_b,
    count(*) as applications, sum(a.label)::bigint as bad_applications, avg(a.label) as bad_rate
from decisions as a join decisions as b using (customer_id, snapshot_date)
where a.model_name < b.model_name
group by all
