with changes as (
    select lines.* exclude (line_id, file_name, line_status), line_id
    from ledger_feed_validation as lines join ledger_feed using (line_id)
    where day(snapshot_date) = 1 and snapshot_date between date '2023-01-01' and date '2025-11-01'
    qualify row_number() over (partition by loan_id, snapshot_date order by received_at desc, line_id desc) = 1
)
select * from changes
union all by name
select * from loaded_ledger anti join changes using (loan_id, snapshot_date)
