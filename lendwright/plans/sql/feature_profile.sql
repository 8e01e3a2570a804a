select feature, snapshot_date, count(*) as row_count, count(*) - count(value) as null_rows,
    min(value) as min_value, max(value) as max_value, avg(value) as mean_value,
    stddev_pop(value) as std_value, median(value) as median_value
from store_numbers
where is_stored
group by feature, snapshot_date
