-- uses: gold_figures, acceptance_gate_summary
SELECT
    published_name,
    year_month,
    count(*) AS row_count,
    coalesce(sum(figure), 0) AS total,
    (SELECT fail_count FROM acceptance_gate_summary) AS gate_fail_count
FROM gold_figures
GROUP BY published_name, year_month
