-- uses: canonical_reclassified
SELECT
    year_month,
    coalesce(transaction_kind, 'missing') AS transaction_kind,
    coalesce(lower(direction), 'missing') AS direction,
    count(*) AS row_count,
    coalesce(sum(amount_abs), 0) AS amount_abs,
    coalesce(sum(amount_signed), 0) AS amount_signed
FROM canonical_reclassified
GROUP BY 1, 2, 3
