with numbered as (
    select *, snapshot_date - to_months((row_number() over (partition by loan_id order by snapshot_date))::int) as spell
    from loan_months
    where behind
),
spells as (
    select loan_id, min(snapshot_date) as start_date, max(snapshot_date) as end_date,
        count(*)::int as month_count, max(dpd) as worst_dpd
    from numbered
    group by loan_id, spell
)
select spells.*, later.loan_id is not null as cured
from spells
left join loan_months as later on later.loan_id = spells.loan_id and later.snapshot_date = end_date + to_months(1)
