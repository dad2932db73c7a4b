-- uses: canonical_qa
SELECT count(*) FILTER (qa_issue = 'expense_inflow_anomaly') AS inflow_expense_anomaly_count
FROM canonical_qa
