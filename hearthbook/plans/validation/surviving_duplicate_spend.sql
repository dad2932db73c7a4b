-- uses: canonical_reclassified
-- The nth look-alike of one run repeats the nth of any other.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name, txn_date, amount_abs, merchant_raw, description_raw, run_id
    ) AS nth
    FROM canonical_reclassified
    WHERE is_spend_target
), judged AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_name, txn_date, amount_abs, merchant_raw, description_raw, nth
    ) > 1 AS is_surplus
    FROM numbered
)
SELECT
    year_month,
    count(*) FILTER (is_surplus) AS surplus_count,
    ifnull(sum(amount_abs) FILTER (is_surplus), 0) AS surplus_amount,
    ifnull(surplus_amount / nullif(sum(amount_abs), 0), 0) AS spend_share
FROM judged
GROUP BY year_month
