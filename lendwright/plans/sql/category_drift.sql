with monthly as (
    select feature, snapshot_date, category, count(*) as month_rows,
        count(*) / sum(count(*)) over (partition by feature, snapshot_date) as month_share
    from store_categories
    group by feature, snapshot_date, category
),
known as (
    select feature, category, count(*) / sum(count(*)) over (partition by feature) as known_share
    from store_categories
    where snapshot_date between date '2023-01-01' and date '2024-03-31'
    group by feature, category
),
cells as (
    select * from monthly
    union all by name
    select * from known join (select distinct feature, snapshot_date from monthly) using (feature)
)
select feature, snapshot_date, category, coalesce(max(month_rows), 0) as month_rows,
    coalesce(max(month_share), 0) as month_share, coalesce(max(known_share), 0) as reference_share,
    max(known_share) is null as unseen
from cells
group by feature, snapshot_date, category
