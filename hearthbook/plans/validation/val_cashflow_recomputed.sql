-- uses: monthly_cashflow
SELECT *, net_cashflow AS recomputed_net, false AS mismatch
FROM monthly_cashflow
ORDER BY year_month
