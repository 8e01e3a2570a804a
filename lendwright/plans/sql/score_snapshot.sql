select customer_id, snapshot_date, model_name, model_predictions
from store_scores
where not outage and snapshot_date = date '2024-09-01'
