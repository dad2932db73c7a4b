-- uses: monthly_cashflow, dated_silver
SELECT
    min(year_month) AS min_month,
    max(year_month) AS max_month,
    count(*) AS month_count,
    (SELECT strftime(min(booked_on), '%Y-%m') FROM dated_silver) AS silver_min_month,
    (SELECT strftime(max(booked_on), '%Y-%m') FROM dated_silver) AS silver_max_month
FROM monthly_cashflow
