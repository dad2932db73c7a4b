-- uses: loaded_copies
SELECT
    canonical_dedup_key, run_id, source_name, txn_date, amount_raw, transaction_kind, category_lv1,
    min(load_no) OVER (PARTITION BY canonical_dedup_key) AS first_load,
    load_no AS winning_load
FROM loaded_copies
QUALIFY place = 1
