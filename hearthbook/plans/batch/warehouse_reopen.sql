-- uses: canonical_typed, canonical_deduped, gold_figures, publish_stable_names
-- uses: acceptance_gate_summary
WITH objects AS (
    SELECT 'canonical_typed_v2' AS object_name, 'stage' AS layer, 'typed' AS content
    UNION ALL
    SELECT 'canonical_' || unnest(['deduped', 'reclassified', 'qa']) || '_v2', 'stage', 'kept'
    UNION ALL
    SELECT published_name, 'stable', published_name FROM publish_stable_names
    UNION ALL
    SELECT target_name, 'gold', published_name FROM publish_stable_names
), figures AS (
    SELECT 'typed' AS content, year_month, amount_abs AS figure FROM canonical_typed
    UNION ALL
    SELECT 'kept', year_month, amount_abs FROM canonical_deduped
    UNION ALL
    FROM gold_figures
)
SELECT
    object_name, layer, count(year_month) AS row_count,
    min(year_month) AS first_month, max(year_month) AS last_month, ifnull(sum(figure), 0) AS total
FROM objects
LEFT JOIN figures USING (content)
GROUP BY ALL
UNION ALL
SELECT 'acceptance_gate_v2', 'gate', 10, NULL, NULL, fail_count FROM acceptance_gate_summary
UNION ALL
SELECT 'acceptance_gate_v2_summary', 'gate', 1, NULL, NULL, fail_count FROM acceptance_gate_summary
