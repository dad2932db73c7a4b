-- uses: non_spend_kinds
-- The decisions that name a known kind, with the key they apply to.
SELECT *, trim(txn_id, ' ') AS canonical_dedup_key
FROM review_decisions
WHERE decided_kind IN (FROM non_spend_kinds) OR decided_kind IN ('income', 'expense', 'unknown')
