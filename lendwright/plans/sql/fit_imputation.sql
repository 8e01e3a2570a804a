select feature,
    case
        when feature in ('num_bank_accounts', 'num_credit_card', 'num_of_loan', 'num_of_delayed_payment', 'age')
            then 'mean'
        when feature in ('delay_from_due_date', 'num_credit_inquiries', 'monthly_balance', 'interest_rate')
            then 'median'
        when starts_with(feature, 'fe_') then 'click_mean'
    end as fill_method,
    case fill_method
        when 'mean' then avg(value)
        when 'median' then median(value)
        else avg(value) filter (with_clicks = 1)
    end as fill_value,
    count(*) - count(value) as missing_rows
from labelled_numbers
where period_name = 'development'
group by feature
having fill_method is not null
