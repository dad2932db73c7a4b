-- uses: gate_verdicts
SELECT check_id, status, metric, observed FROM gate_verdicts WHERE scope = 'all'
