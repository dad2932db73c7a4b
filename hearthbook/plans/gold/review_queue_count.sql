-- uses: review_queue_detail
SELECT year_month, ifnull(review_reason, 'unspecified') AS review_reason, count(*) AS review_count
FROM review_queue_detail
GROUP BY 1, 2
