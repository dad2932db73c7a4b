-- uses: parsed_lines
SELECT
    file_id,
    count(*) FILTER (verdict = 'skipped') AS skipped_count,
    count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) - skipped_count - accepted_count AS rejected_count,
    ifnull(sum(amount) FILTER (verdict = 'accepted'), 0) AS net_amount,
    min(txn_date) FILTER (verdict = 'accepted') AS first_date,
    max(txn_date) FILTER (verdict = 'accepted') AS last_date
FROM parsed_lines
GROUP BY file_id
