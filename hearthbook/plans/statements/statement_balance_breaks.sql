-- uses: statement_csv_ingest
WITH running AS (
    SELECT *, sum(amount) OVER (PARTITION BY file_id ORDER BY line_no) AS moved
    FROM statement_csv_ingest
)
SELECT
    file_id, line_no, source_name, txn_date,
    lag(line_no) OVER in_file AS previous_line_no,
    balance,
    lag(balance - moved) OVER in_file + moved AS expected_balance,
    balance - expected_balance AS missing_amount
FROM running
WHERE balance IS NOT NULL
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
QUALIFY missing_amount <> 0
