-- uses: monthly_cashflow
SELECT * RENAME (net_cashflow AS estimated_savings) FROM monthly_cashflow
