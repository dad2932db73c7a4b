-- uses: review_queue_count, canonical_deduped
WITH loaded AS (
    SELECT year_month, ifnull(review_reason, 'unspecified') AS review_reason, count(*) AS flagged
    FROM canonical_deduped
    WHERE needs_review_flag
    GROUP BY 1, 2
), both_counts AS (
    SELECT
        year_month, review_reason,
        ifnull(review_count, 0) AS review_count, ifnull(flagged, 0) AS review_count_before
    FROM review_queue_count
    FULL JOIN loaded USING (year_month, review_reason)
)
SELECT *, row_number() OVER (
    PARTITION BY year_month ORDER BY review_count DESC, review_reason
)::INTEGER AS reason_rank
FROM both_counts
ORDER BY year_month, reason_rank
