-- uses: duplicates_before_after
SELECT coalesce(sum(key_count), 0)::BIGINT AS duplicate_key_count
FROM duplicates_before_after
WHERE stage = 'after' AND copies > 1
