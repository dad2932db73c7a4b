-- uses: gate_verdicts
SELECT try_cast(scope AS BIGINT) AS household_id, check_id, status, observed
FROM gate_verdicts
WHERE scope <> 'all'
