-- uses: statement_csv_ingest
WITH lines AS (
    SELECT
        *,
        date_trunc('month', txn_date) AS first_day,
        balance - sum(amount) OVER (PARTITION BY file_id, first_day ORDER BY line_no) AS started_at
    FROM statement_csv_ingest
    WHERE layout LIKE 'bank%'
), exports AS (
    SELECT
        source_name, first_day, min(txn_date) AS from_day, max(txn_date) AS to_day,
        (count(balance) > 0, count(*), file_id) AS merit,
        any_value(started_at ORDER BY line_no) AS opening,
        any_value(started_at ORDER BY line_no DESC) + sum(amount) AS closing
    FROM lines
    GROUP BY source_name, first_day, file_id
), months AS (
    SELECT
        source_name, first_day, count(*) AS file_count,
        first(opening ORDER BY from_day, merit DESC) AS opening_balance,
        first(closing ORDER BY to_day DESC, merit DESC) AS closing_balance
    FROM exports
    GROUP BY 1, 2
)
SELECT
    m.source_name, strftime(m.first_day, '%Y-%m') AS year_month, m.file_count,
    m.opening_balance, m.closing_balance,
    m.opening_balance - earlier.closing_balance AS unexplained_amount
FROM months m
LEFT JOIN months earlier
    ON earlier.source_name = m.source_name AND earlier.first_day + INTERVAL 1 MONTH = m.first_day
