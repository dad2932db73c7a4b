-- uses: canonical_reclassified, statement_csv_ingest
WITH spans AS (
    SELECT source_name, min(txn_date) AS first_day, max(txn_date) AS last_day
    FROM statement_csv_ingest
    GROUP BY source_name, file_id, date_trunc('month', txn_date)
)
SELECT
    canonical_dedup_key, source_name, txn_date, amount_abs, merchant_raw, description_raw,
    transaction_kind
FROM canonical_reclassified l
SEMI JOIN spans ON spans.source_name = l.source_name AND l.txn_date BETWEEN first_day AND last_day
ANTI JOIN statement_csv_ingest s
    ON s.source_name = l.source_name
    AND s.txn_date = l.txn_date
    AND abs(s.amount) = l.amount_abs
    AND s.merchant_raw IS NOT DISTINCT FROM l.merchant_raw
    AND s.description_raw IS NOT DISTINCT FROM l.description_raw
