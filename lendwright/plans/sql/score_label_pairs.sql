select scores.customer_id, scores.snapshot_date, model_name, model_predictions, loan_id,
    outcomes.snapshot_date as label_date, label
from model_scores as scores
join gold_label_store as outcomes
    on scores.customer_id = outcomes.customer_id and outcomes.snapshot_date = scores.snapshot_date + to_months(6)
where model_predictions is not null
