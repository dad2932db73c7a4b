-- uses: parsed_lines
SELECT
    file_id, line_no, source_name, layout, txn_date, amount, balance, merchant_raw, description_raw
FROM parsed_lines
WHERE verdict = 'accepted'
