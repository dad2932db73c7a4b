-- uses: issues_by_stage
WITH stages AS (
    SELECT unnest(['typed', 'deduped', 'reclassified']) AS stage, year_month
    FROM (SELECT DISTINCT year_month FROM issues_by_stage)
), cells AS (
    SELECT *, unnest(['expense_inflow_anomaly', 'excluded_kind_marked_spend']) AS issue FROM stages
)
SELECT
    stage, issue AS qa_issue, year_month,
    count(canonical_dedup_key) AS row_count, coalesce(sum(amount_abs), 0) AS amount
FROM cells
LEFT JOIN issues_by_stage USING (stage, issue, year_month)
GROUP BY ALL
