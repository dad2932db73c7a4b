-- uses: ranked_copies
SELECT
    canonical_dedup_key,
    concat_ws(
        ',',
        if(count(DISTINCT [amount_raw]) > 1, 'amount_raw', NULL),
        if(count(DISTINCT [category_lv1]) > 1, 'category_lv1', NULL),
        if(count(DISTINCT [direction]) > 1, 'direction', NULL),
        if(count(DISTINCT [source_name]) > 1, 'source_name', NULL),
        if(count(DISTINCT [transaction_kind]) > 1, 'transaction_kind', NULL),
        if(count(DISTINCT [txn_date]) > 1, 'txn_date', NULL)
    ) AS conflicting_columns,
    count(*) AS row_count,
    count(DISTINCT (amount_raw, category_lv1, direction, source_name, transaction_kind, txn_date))
        AS version_count,
    max(amount_abs) - min(amount_abs) AS amount_spread,
    first(run_id ORDER BY place) AS kept_run_id
FROM ranked_copies
GROUP BY canonical_dedup_key
HAVING conflicting_columns <> ''
