with numbers as (
    select *, snapshot_date between date '2023-01-01' and date '2024-03-31' as in_reference
    from store_numbers
    where is_stored
),
references_by_feature as (
    select feature, list(value order by value) filter (value is not null) as sorted,
        avg((value is null)::int) as reference_null_share
    from numbers
    where in_reference
    group by feature
),
edges as (
    select distinct feature,
        sorted[tenths // 10 + 1]
            + tenths % 10 / 10 * (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) as edge
    from (select *, (len(sorted) - 1) * unnest(range(11)) as tenths from references_by_feature where sorted is not null)
),
bins as (
    select feature,
        if(row_number() over rising = 1, '-inf'::double, edge) as low,
        if(lead(edge, 2) over rising is null, 'inf'::double, lead(edge) over rising) as high
    from edges
    window rising as (partition by feature order by edge)
    qualify row_number() over rising = 1 or lead(edge) over rising is not null
),
counts as (
    select feature, snapshot_date, count(*) filter (value >= low and value < high) as month_rows,
        sum(if(in_reference, month_rows, 0)) over (partition by feature, low) as reference_rows
    from numbers join bins using (feature)
    where value is not null
    group by feature, snapshot_date, in_reference, low
),
shares as (
    select *,
        if(month_rows = 0, 0.0001, month_rows / sum(month_rows) over same_date) as c,
        if(reference_rows = 0, 0.0001, reference_rows / sum(reference_rows) over same_date) as r
    from counts
    window same_date as (partition by feature, snapshot_date)
)
select feature, snapshot_date, psi, null_share, reference_null_share
from (select feature, snapshot_date, avg((value is null)::int) as null_share from numbers group by all)
left join (select feature, snapshot_date, sum((c - r) * ln(c / r)) as psi from shares group by all)
    using (feature, snapshot_date)
left join references_by_feature using (feature)
