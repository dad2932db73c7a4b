-- uses: monthly_spend_by_category
SELECT
    year_month,
    first(category_lv1 ORDER BY spend DESC, category_lv1) AS category_lv1,
    max(spend) AS spend_amount,
    if(sum(spend) = 0, 0, max(spend) / sum(spend)) AS spend_share
FROM (
    SELECT year_month, category_lv1, coalesce(sum(spend_amount), 0) AS spend
    FROM monthly_spend_by_category
    GROUP BY ALL
)
GROUP BY year_month
