select loan_id, customer_id, if(dpd >= 30, 1, 0) as label, '30dpd_6mob' as label_def, snapshot_date
from ledger_arrears
where mob = 6
