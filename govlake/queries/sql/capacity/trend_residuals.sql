SELECT sku, week_start_date, week_index, cu_actual, intercept + slope * week_index AS cu_fitted,
       coalesce(cu_actual, 0) - cu_fitted AS residual
FROM weekly_usage JOIN capacity_trend_fit USING (sku)
