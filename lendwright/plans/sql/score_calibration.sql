select model_name, least(floor(10 * model_predictions::double), 9)::int as band, count(*) as pair_count,
    avg(model_predictions::double) as mean_score, avg(label) as bad_rate,
    avg((model_predictions::double - label) ** 2) as brier_score
from score_label_pairs
group by all
