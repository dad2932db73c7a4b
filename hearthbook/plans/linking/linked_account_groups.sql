-- uses: canonical_reclassified
WITH RECURSIVE ties AS (
    SELECT DISTINCT source_name, nullif(matched_group_id, '') AS tie
    FROM canonical_reclassified
    WHERE source_name IS NOT NULL
), links AS (
    SELECT DISTINCT unnest([member, hub]) AS source_name, unnest([hub, member]) AS other
    FROM (
        SELECT source_name AS member, min(source_name) OVER (PARTITION BY tie) AS hub
        FROM ties
        WHERE tie IS NOT NULL
    )
), reached(source_name, origin) AS (
    SELECT source_name, source_name FROM ties
    UNION
    SELECT other, origin FROM reached JOIN links USING (source_name) WHERE origin < other
)
SELECT
    source_name,
    group_name,
    count(*) OVER (PARTITION BY group_name) AS group_size,
    count(DISTINCT household_id) OVER (PARTITION BY group_name) AS household_count
FROM (SELECT source_name, min(origin) AS group_name FROM reached GROUP BY source_name)
LEFT JOIN source_accounts USING (source_name)
