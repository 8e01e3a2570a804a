-- The clickstream rows of the load calendar.
select *
from clickstream
where day(snapshot_date) = 1 and snapshot_date between date '2023-01-01' and date '2024-12-01'
