-- uses: keyed_copies
WITH RECURSIVE looks AS (
    SELECT DISTINCT canonical_dedup_key AS node, dense_rank() OVER (
        ORDER BY source_name, txn_date, amount_abs, merchant_raw, description_raw
    ) AS look
    FROM keyed_copies
), links AS (
    SELECT unnest([member, hub]) AS node, unnest([hub, member]) AS other
    FROM (SELECT node AS member, min(node) OVER (PARTITION BY look) AS hub FROM looks)
    WHERE member <> hub
), reached(node, origin) AS (
    SELECT node, node FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT
    node AS canonical_dedup_key,
    min(origin) AS group_key,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY node
