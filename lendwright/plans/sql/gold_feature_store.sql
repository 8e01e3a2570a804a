with applications as (
    select * from gold_attributes full join gold_financials using (customer_id, snapshot_date)
)
select * replace (coalesce(clicks.clickstream_days, 0) as clickstream_days),
    (clicks.clickstream_days is not null)::int as has_clickstream
from applications left join gold_click_features as clicks using (customer_id)
