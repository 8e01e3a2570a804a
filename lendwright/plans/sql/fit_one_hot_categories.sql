select feature,
    (row_number() over (partition by feature order by category nulls last) - 1)::int as category_no,
    category,
    if(category_no = 0, null, feature || '_' || coalesce(category, 'None')) as column_name,
    count(*) as fit_rows
from labelled_categories
where period_name = 'development'
group by feature, category
