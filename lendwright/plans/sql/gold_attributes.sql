select customer_id, snapshot_date, age, coalesce(occupation, 'Unknown') as occupation
from silver_attributes
