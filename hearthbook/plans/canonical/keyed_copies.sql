-- uses: canonical_typed
-- The typed rows with their duplicate key. Very large and very small amounts are hashed as 1.25E7.
WITH spelled AS (
    SELECT amount_raw AS value, if(
        amount_raw = 0 OR (abs(amount_raw) >= 0.001 AND abs(amount_raw) < 1e7),
        amount_raw::VARCHAR,
        regexp_replace(
            [
                candidate
                FOR candidate IN [printf('%.' || n || 'E', amount_raw) FOR n IN range(1, 17)]
                IF candidate::DOUBLE = amount_raw
            ][1],
            'E\+?(-?)0*', 'E\1'
        )
    ) AS spelling
    FROM (SELECT DISTINCT amount_raw FROM canonical_typed WHERE amount_raw <> 0)
)
SELECT t.*, if(
    length(trim(txn_id, ' ')) > 0,
    trim(txn_id, ' '),
    sha256(concat(
        source_name, '||', txn_date, '||', coalesce(spelling, amount_raw::VARCHAR), '||',
        merchant_raw, '||', description_raw, '||', transaction_kind
    ))
) AS canonical_dedup_key
FROM canonical_typed t
LEFT JOIN spelled ON value = amount_raw
