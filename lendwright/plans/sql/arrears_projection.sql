with recursive seen as (
    select from_band, to_band, sum(loans) / sum(sum(loans)) over (partition by from_band) as chance
    from roll_rates
    where snapshot_date < date '2025-01-01'
    group by from_band, to_band
),
bands as (
    select unnest([0, 1, 2, 3]) as band
),
chances as (
    select * from seen
    union all
    select band, band, (band not in (select from_band from seen))::double from bands
),
book as (
    select 0 as months_ahead, bands.band, count(loan_id)::double as expected_loans
    from bands left join loan_months as loans on loans.band = bands.band and snapshot_date = date '2025-01-01'
    group by bands.band
    union all
    select months_ahead + 1, to_band, sum(expected_loans * chance)
    from book join chances on band = from_band
    where months_ahead < 12
    group by months_ahead, to_band
)
select * from book
