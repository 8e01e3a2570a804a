with schedule as (
    select model_name,
        unnest(generate_series(date '2023-01-01', date '2025-01-01', to_months(1)))::date as snapshot_date
    from (select distinct model_name from model_scores)
)
select model_name, snapshot_date, count(customer_id) as feature_rows
from schedule
anti join model_scores using (model_name, snapshot_date)
left join gold_feature_store using (snapshot_date)
group by all
