-- uses: canonical_reclassified
WITH months AS (
    SELECT
        *, unnest(generate_series(DATE '2025-09-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS start
    FROM source_accounts
), expected AS (
    SELECT source_name, strftime(start, '%Y-%m') AS year_month, household_id
    FROM months
    WHERE ifnull(opened_on <= last_day(start), true) AND ifnull(closed_on >= start, true)
)
SELECT
    source_name, year_month, household_id,
    count(txn_date) AS row_count,
    max(txn_date) AS last_txn_date,
    CASE row_count
        WHEN 0 THEN 'missing'
        WHEN count(*) FILTER (data_completeness_status = 'complete') THEN 'complete'
        ELSE 'incomplete'
    END AS status
FROM expected
LEFT JOIN canonical_reclassified USING (source_name, year_month)
GROUP BY source_name, year_month, household_id
