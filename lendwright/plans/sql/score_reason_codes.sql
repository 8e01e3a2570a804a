select customer_id, snapshot_date, model_name, model_predictions,
    (row_number() over (partition by model_name, row_no order by weight * value desc, input_no))::int as reason_no,
    feature, category, weight * value as contribution
from store_scores join model_inputs using (model_name, row_no, outage) join model_bank using (model_name)
where not outage and model_kind = 'linear' and model_predictions >= 0.5 and weight * value > 0
qualify reason_no <= 3
