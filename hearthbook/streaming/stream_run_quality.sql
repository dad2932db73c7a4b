-- uses: dated_silver
SELECT
    ifnull(run_id, 'missing') AS run_id,
    count(*) AS row_count,
    count(*) - count(booked_on) AS bad_date_count,
    count(*) FILTER (booked_on < '2025-09-01') AS before_window_count,
    count(*) FILTER (txn_id IS NULL OR regexp_full_match(txn_id, ' *')) AS no_id_count,
    count(*) FILTER (lower(direction) = 'inflow' AND transaction_kind = 'expense')
        AS inflow_expense_count,
    count(*) FILTER (needs_review_flag) AS flagged_count
FROM dated_silver
GROUP BY 1
