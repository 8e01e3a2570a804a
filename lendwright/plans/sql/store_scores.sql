-- Every model's score for each store row, as it is and under a clickstream outage.
with recursive nodes as (
    select model_name, unnest(nodes, recursive := true) from model_bank
),
cases as (
    select model_name, intercept, row_no, customer_id, snapshot_date, unnest([false, true]) as outage
    from model_bank, numbered_store
),
paths as (
    select model_name, row_no, outage, tree_no, node_no
    from cases join nodes using (model_name)
    where node_no = 0
    union all
    select model_name, row_no, outage, tree_no,
        case when value is null then missing_node when value < threshold then yes_node else no_node end
    from paths
    join nodes using (model_name, tree_no, node_no)
    join model_inputs using (model_name, row_no, outage, input_no)
),
terms as (
    select model_name, row_no, outage, leaf as term from paths join nodes using (model_name, tree_no, node_no)
    union all
    select model_name, row_no, outage, weight * value
    from model_inputs join model_bank using (model_name)
    where model_kind = 'linear'
)
select row_no, outage, customer_id, snapshot_date, model_name,
    (1 / (1 + exp(-intercept - coalesce(sum(term), 0))))::float as model_predictions
from cases left join terms using (model_name, row_no, outage)
group by row_no, outage, customer_id, snapshot_date, model_name, intercept
