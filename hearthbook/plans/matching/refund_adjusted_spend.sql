-- uses: household_ledger
WITH RECURSIVE legs AS (
    SELECT
        canonical_dedup_key, txn_date, is_spend_target,
        dense_rank() OVER (ORDER BY source_name, merchant_raw, amount_abs) AS pool,
        row_number() OVER (
            PARTITION BY source_name, merchant_raw, amount_abs, is_spend_target
            ORDER BY txn_date DESC, canonical_dedup_key
        ) AS place
    FROM household_ledger
    WHERE (is_spend_target OR transaction_kind = 'refund')
        AND merchant_raw IS NOT NULL AND amount_abs IS NOT NULL
), turns AS (
    -- After each refund, latest first, the place of the last purchase that has been taken.
    SELECT DISTINCT pool, 0::BIGINT AS refund_place, 0::BIGINT AS taken
    FROM legs
    WHERE NOT is_spend_target
    UNION ALL
    SELECT t.pool, r.place, ifnull(min(p.place), t.taken)
    FROM turns t
    JOIN legs r ON r.pool = t.pool AND NOT r.is_spend_target AND r.place = t.refund_place + 1
    LEFT JOIN (FROM legs WHERE is_spend_target) p
        ON p.pool = t.pool AND p.place > t.taken
        AND p.txn_date <= r.txn_date AND p.txn_date >= r.txn_date - 90
    GROUP BY t.pool, r.place, t.taken
), refunded AS (
    SELECT DISTINCT canonical_dedup_key AS purchase_key
    FROM legs
    JOIN turns ON turns.pool = legs.pool AND taken = place
    WHERE is_spend_target
)
SELECT
    household_id,
    year_month,
    ifnull(sum(amount_abs), 0) AS real_spend_amount,
    count(purchase_key) AS refunded_count,
    ifnull(sum(amount_abs) FILTER (purchase_key IS NOT NULL), 0) AS refunded_amount,
    ifnull(sum(amount_abs) FILTER (purchase_key IS NULL), 0) AS net_spend
FROM household_ledger
LEFT JOIN refunded ON purchase_key = canonical_dedup_key
WHERE is_spend_target
GROUP BY 1, 2
