-- uses: judged_copies
WITH steps AS (
    SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS step FROM ingest_runs
), visible AS (
    SELECT
        canonical_dedup_key, place, year_month, new_kind, new_spend, amount_abs,
        unnest(generate_series(step, (SELECT max(step) FROM steps))) AS as_of
    FROM judged_copies
    JOIN steps USING (run_id)
), figures AS (
    SELECT
        as_of,
        year_month,
        ifnull(sum(amount_abs) FILTER (new_kind = 'income'), 0) AS income_amount,
        ifnull(sum(amount_abs) FILTER (new_spend), 0) AS real_spend_amount
    FROM (FROM visible QUALIFY place = min(place) OVER (PARTITION BY as_of, canonical_dedup_key))
    GROUP BY ALL
)
SELECT
    run_id, f.year_month, f.income_amount, f.real_spend_amount,
    f.real_spend_amount - ifnull(earlier.real_spend_amount, 0) AS spend_change
FROM figures f
JOIN steps ON step = f.as_of
LEFT JOIN figures earlier ON earlier.as_of = f.as_of - 1 AND earlier.year_month = f.year_month
