-- uses: acceptance_gate
SELECT
    count(*) FILTER (status = 'FAIL') AS fail_count,
    count(*) FILTER (status = 'WARN') AS warn_count,
    count(*) FILTER (status = 'PASS') AS pass_count
FROM acceptance_gate
