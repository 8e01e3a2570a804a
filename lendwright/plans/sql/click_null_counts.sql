select snapshot_date, count(*) as row_count, count(*) - count(columns('^(fe_[0-9]+)_mean$')) as "\1_nulls"
from gold_feature_store
group by snapshot_date
