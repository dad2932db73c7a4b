-- uses: keyed_copies, canonical_deduped, canonical_reclassified, non_spend_kinds
-- The rows of three stages, each with its semantic defect.
SELECT staged.*, ['expense_inflow_anomaly', 'excluded_kind_marked_spend'][list_position([
    lower(direction) = 'inflow' AND transaction_kind = 'expense',
    is_spend_target AND kind IS NOT NULL
], true)] AS issue
FROM (
    SELECT 'typed' AS stage, * FROM keyed_copies
    UNION ALL BY NAME
    SELECT 'deduped' AS stage, * FROM canonical_deduped
    UNION ALL BY NAME
    SELECT 'reclassified' AS stage, * FROM canonical_reclassified
) staged
LEFT JOIN non_spend_kinds ON kind = transaction_kind
