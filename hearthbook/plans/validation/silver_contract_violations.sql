-- uses: dated_silver, non_spend_kinds
WITH breaches AS (
    SELECT source_name AS account, unnest([
        if(transaction_kind IN (FROM non_spend_kinds)
            OR transaction_kind IN ('income', 'expense', 'unknown'), NULL, 'kind'),
        if(lower(direction) IN ('inflow', 'outflow'), NULL, 'direction'),
        if(lower(source_type) IN ('bank', 'card'), NULL, 'source_type'),
        if(owner_scope IN ('family', 'personal'), NULL, 'owner_scope'),
        if(amount IS NULL, 'amount', NULL),
        if(booked_on IS NULL, 'txn_date', NULL),
        if(source_name IN (SELECT source_name FROM source_accounts), NULL, 'source_name'),
        if(run_id IN (SELECT run_id FROM ingest_runs), NULL, 'run_id')
    ]) AS check_name, 1 AS one
    FROM dated_silver
)
SELECT
    check_name,
    count(one) AS row_count,
    count(DISTINCT account) AS source_count,
    count(one) / (SELECT greatest(count(*), 1) FROM silver_transactions) AS row_share
FROM unnest([
    'kind', 'direction', 'source_type', 'owner_scope', 'amount', 'txn_date', 'source_name', 'run_id'
]) names(check_name)
LEFT JOIN breaches USING (check_name)
GROUP BY check_name
