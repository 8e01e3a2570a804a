select customer_id, snapshot_date, model_name, model_predictions
from store_scores
where not outage and day(snapshot_date) = 1 and snapshot_date between date '2023-01-01' and date '2024-08-01'
