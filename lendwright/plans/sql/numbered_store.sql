-- The feature store with its calendar features, numbered so that repeated rows can be told apart.
select row_number() over () as row_no, *,
    year(snapshot_date) as snapshot_year, month(snapshot_date) as snapshot_month,
    quarter(snapshot_date) as snapshot_quarter
from gold_feature_store
