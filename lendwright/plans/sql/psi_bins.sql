with scores as (
    select model_name, snapshot_date, model_predictions::double as score,
        snapshot_date between date '2023-01-01' and date '2024-03-01' as in_reference
    from model_scores
    where model_predictions is not null
),
positions as (
    select model_name, sorted, (len(sorted) - 1) * unnest(range(11)) as tenths
    from (select model_name, list(score order by score) as sorted from scores where in_reference group by all)
),
edges as (
    select distinct model_name,
        sorted[tenths // 10 + 1]
            + tenths % 10 / 10 * (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) as edge
    from positions
),
bins as (
    select model_name, (row_number() over rising)::int as bin_no, edge as lower_edge,
        lead(edge) over rising as upper_edge, lead(edge, 2) over rising is null as is_last
    from edges
    window rising as (partition by model_name order by edge)
    qualify upper_edge is not null
),
counts as (
    select model_name, snapshot_date, bin_no, lower_edge, upper_edge,
        count(*) filter ((bin_no = 1 or score >= lower_edge) and (is_last or score < upper_edge)) as month_rows,
        sum(if(in_reference, month_rows, 0)) over (partition by model_name, bin_no) as reference_rows
    from scores join bins using (model_name)
    group by model_name, snapshot_date, in_reference, bin_no, lower_edge, upper_edge
),
shares as (
    select *,
        if(month_rows = 0, 0.0001, month_rows / sum(month_rows) over same_date) as c,
        if(reference_rows = 0, 0.0001, reference_rows / sum(reference_rows) over same_date) as r
    from counts
    window same_date as (partition by model_name, snapshot_date)
)
select model_name, snapshot_date, bin_no, lower_edge, upper_edge, reference_rows::bigint as reference_rows, month_rows,
    (c - r) * ln(c / r) as psi_term
from shares
