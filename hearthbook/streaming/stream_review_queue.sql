-- uses: canonical_reclassified, review_decisions_merge
SELECT canonical_dedup_key, source_name, txn_date, l.amount_abs, review_reason, decision_id
FROM canonical_reclassified l
LEFT JOIN review_decisions_merge decided USING (canonical_dedup_key)
WHERE coalesce(decided.needs_review_flag, l.needs_review_flag)
