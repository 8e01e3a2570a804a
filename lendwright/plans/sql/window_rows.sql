-- The feature rows of both training windows with their customers' labels and all features.
select customer_id, store.snapshot_date, loan_id, label,
    if(store.snapshot_date >= date '2024-04-01', 'oot', 'development') as period_name,
    store.* exclude (customer_id, snapshot_date),
    year(store.snapshot_date)::int as snapshot_year,
    month(store.snapshot_date)::int as snapshot_month,
    quarter(store.snapshot_date)::int as snapshot_quarter
from gold_feature_store as store left join gold_label_store using (customer_id)
where store.snapshot_date between date '2023-01-01' and date '2024-08-31'
