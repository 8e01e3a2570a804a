select snapshot_date,
    (sum(1) filter (has_clickstream = 0))::bigint as without_clicks,
    (sum(1) filter (has_clickstream = 1))::bigint as with_clicks
from gold_feature_store
group by snapshot_date
