-- uses: dated_silver
SELECT
    * EXCLUDE (txn_date, amount, booked_on, due_on),
    booked_on AS txn_date,
    amount AS amount_raw,
    strftime(booked_on, '%Y-%m') AS year_month,
    abs(amount) AS amount_abs,
    coalesce(MAP {'inflow': 1, 'outflow': -1}[lower(direction)] * abs(amount), amount)
        AS amount_signed
FROM dated_silver
WHERE booked_on >= '2025-09-01'
