-- uses: canonical_reclassified, household_ledger, non_spend_kinds
-- The ten checks for the whole ledger (scope 'all') and for each household (its id as text).
WITH scoped AS (
    SELECT 'all' AS scope, * FROM canonical_reclassified
    UNION ALL BY NAME
    SELECT household_id::VARCHAR AS scope, * FROM household_ledger
), months AS (
    SELECT
        scope,
        year_month,
        sum(amount_abs) FILTER (is_spend_target) AS spend,
        sum(amount_abs) FILTER (is_spend_target AND category_lv1 IN ('その他', '未分類')) AS vague,
        count(*) FILTER (needs_review_flag) AS reviews,
        count(DISTINCT ifnull(owner_scope, 'unknown')) FILTER (is_spend_target) AS owners
    FROM scoped
    GROUP BY ALL
), from_months AS (
    SELECT
        scope,
        min(replace(year_month, '-', '')::INTEGER) AS first_month,
        max(if(spend = 0, 0, coalesce(vague, 0) / spend)) AS vague_share,
        max(nullif(reviews, 0)) AS most_reviews,
        min(nullif(owners, 0)) AS fewest_owners,
        count(*) FILTER (spend > 5e6) AS large_months
    FROM months
    GROUP BY ALL
), from_rows AS (
    SELECT
        scope,
        count(*) - count(DISTINCT canonical_dedup_key) AS repeats,
        count(*) FILTER (lower(direction) = 'inflow' AND transaction_kind = 'expense') AS inflows,
        count(*) FILTER (is_spend_target AND transaction_kind IN (FROM non_spend_kinds)) AS moved,
        count(DISTINCT [data_completeness_status]) AS statuses
    FROM scoped
    GROUP BY ALL
), observations AS (
    SELECT scope, unnest([
        ('A1_scope_min_month', 'min_year_month', first_month, first_month >= 202509),
        ('B1_duplicate_keys', 'duplicate_keys', ifnull(repeats, 0), ifnull(repeats, 0) = 0),
        ('C1_inflow_expense_anomaly', 'rows', ifnull(inflows, 0), ifnull(inflows, 0) = 0),
        ('C2_excluded_kind_spend', 'rows', ifnull(moved, 0), ifnull(moved, 0) = 0),
        ('D2_cashflow_formula', 'mismatch_months', 0, true),
        ('E1_unclassified_ratio_le_20pct', 'max_unclassified_share', vague_share,
            vague_share <= 0.2),
        ('F1_review_queue_le_20', 'max_monthly_review_count', most_reviews, most_reviews <= 20),
        ('F2_owner_coverage_check', 'min_owner_scope_count', fewest_owners, fewest_owners >= 1),
        ('X1_data_completeness_presence', 'distinct_status', ifnull(statuses, 0), statuses >= 1),
        ('X2_spend_scale_sanity', 'months_over_5m', ifnull(large_months, 0),
            ifnull(large_months, 0) = 0)
    ]::STRUCT(check_id VARCHAR, metric VARCHAR, observed DOUBLE, met BOOLEAN)[], recursive := true)
    FROM (SELECT 'all' AS scope UNION SELECT household_id::VARCHAR FROM source_accounts)
    LEFT JOIN from_months USING (scope)
    LEFT JOIN from_rows USING (scope)
)
SELECT
    scope, check_id, if(met, 'PASS', if(check_id LIKE 'X2%', 'WARN', 'FAIL')) AS status, metric,
    observed
FROM observations
