select model_name, snapshot_date, (row_number() over (partition by model_name order by snapshot_date))::int as month_no,
    roc_auc, f2_score, psi, f2_score < 0.7907 as below_baseline,
    case when psi >= 0.2 then 'significant' when psi >= 0.1 then 'moderate' when psi < 0.1 then 'stable' end
        as psi_level
from monitor_monthly_metrics
