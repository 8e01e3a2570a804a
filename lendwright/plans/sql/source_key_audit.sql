with raw as (
    select 'loan_ledger' as table_name, loan_id as id, customer_id, snapshot_date, to_json(t) as content
    from loan_ledger as t
    union all select 'clickstream', customer_id, customer_id, snapshot_date, to_json(t) from clickstream as t
    union all select 'customer_attributes', customer_id, customer_id, snapshot_date, to_json(t)
    from customer_attributes as t
    union all select 'customer_financials', customer_id, customer_id, snapshot_date, to_json(t)
    from customer_financials as t
)
select table_name,
    count(*) as row_count,
    count(*) - count(distinct content) as repeated_rows,
    count(distinct (id, snapshot_date)) filter (versions > 1) as conflicting_keys,
    count(*) filter (day(snapshot_date) != 1) as off_calendar_rows,
    count(distinct customer_id) filter (customer_id not in (select customer_id from customer_attributes))
        as unknown_customers
from (select *, count(distinct content) over (partition by table_name, id, snapshot_date) as versions from raw)
group by table_name
