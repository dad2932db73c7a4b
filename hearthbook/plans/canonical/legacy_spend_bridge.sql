-- uses: dated_silver, judged_copies
SELECT year_month, bucket, count(*) AS row_count, coalesce(sum(amount_abs), 0) AS amount
FROM (
    SELECT year_month, amount_abs, CASE
        WHEN place > 1 THEN 'duplicate'
        WHEN arrived THEN 'inflow'
        WHEN new_spend THEN 'real_spend'
        ELSE 'not_spend_target'
    END AS bucket
    FROM judged_copies
    WHERE spent
    UNION ALL
    SELECT
        coalesce(strftime(booked_on, '%Y-%m'), 'unknown'),
        abs(amount),
        if(booked_on IS NULL, 'no_date', 'before_window')
    FROM dated_silver
    WHERE transaction_kind = 'expense' AND (booked_on IS NULL OR booked_on < '2025-09-01')
)
GROUP BY ALL
