-- uses: canonical_reclassified
WITH charges AS (
    SELECT *, coalesce(merchant_raw, description_raw) AS payee
    FROM canonical_reclassified
    WHERE is_spend_target AND amount_abs > 0 AND source_name IS NOT NULL AND payee IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source_name, payee, year_month) = 1
), starts AS (
    SELECT *, date_diff(
        'month', lag(txn_date) OVER (PARTITION BY source_name, payee ORDER BY txn_date), txn_date
    ) IS DISTINCT FROM 1 AS starts_streak
    FROM charges
), streaks AS (
    SELECT
        *,
        count_if(starts_streak) OVER (PARTITION BY source_name, payee ORDER BY txn_date) AS streak
    FROM starts
)
SELECT
    source_name, payee, min(year_month) AS first_month, max(year_month) AS last_month,
    count(*) AS month_count,
    avg(amount_abs) AS average_amount,
    last(amount_abs ORDER BY txn_date) AS last_amount,
    last(category_lv1 ORDER BY txn_date) AS category_lv1
FROM streaks
GROUP BY source_name, payee, streak
HAVING count(*) >= 4 AND max(amount_abs) <= 1.5 * min(amount_abs)
