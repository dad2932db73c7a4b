-- uses: canonical_deduped
SELECT year_month, data_completeness_status, count(*) AS row_count
FROM canonical_deduped
GROUP BY ALL
