-- uses: dated_silver
SELECT
    coalesce(run_id, 'missing') AS run_id,
    if(txn_date IS NULL, 'missing_date', if(booked_on IS NULL, 'unreadable_date', 'before_window'))
        AS reason,
    count(*) AS row_count,
    coalesce(sum(abs(amount)), 0) AS amount
FROM dated_silver
WHERE booked_on IS NULL OR booked_on < '2025-09-01'
GROUP BY 1, 2
