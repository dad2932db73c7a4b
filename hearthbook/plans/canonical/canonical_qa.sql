-- uses: issues_by_stage
SELECT
    canonical_dedup_key, r.year_month, r.source_name, r.transaction_kind, r.amount_abs,
    d.issue AS qa_issue_before, r.issue AS qa_issue
FROM issues_by_stage r
JOIN issues_by_stage d USING (canonical_dedup_key)
WHERE r.stage = 'reclassified' AND d.stage = 'deduped'
