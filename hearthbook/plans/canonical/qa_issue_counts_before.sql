-- uses: issues_by_stage
SELECT
    source_name, issue AS qa_issue, count(*) AS row_count, coalesce(sum(amount_abs), 0) AS amount
FROM issues_by_stage
WHERE stage = 'deduped' AND issue IS NOT NULL
GROUP BY ALL
