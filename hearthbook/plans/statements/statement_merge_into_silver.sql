-- uses: statement_csv_ingest, dated_silver
WITH judged AS (
    SELECT
        file_id,
        abs(l.amount) AS size,
        EXISTS (
            FROM dated_silver s
            WHERE s.source_name = l.source_name
                AND s.booked_on = l.txn_date
                AND abs(s.amount) = abs(l.amount)
                AND s.merchant_raw IS NOT DISTINCT FROM l.merchant_raw
                AND s.description_raw IS NOT DISTINCT FROM l.description_raw
        ) AS known,
        row_number() OVER (
            PARTITION BY l.source_name, txn_date, abs(amount), merchant_raw, description_raw
            ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
        ) AS place
    FROM statement_csv_ingest l
    JOIN statement_files USING (file_id)
)
SELECT
    file_id,
    count(*) FILTER (known) AS known_count,
    count(*) FILTER (NOT known AND place = 1) AS inserted_count,
    count(*) FILTER (NOT known AND place > 1) AS repeated_count,
    ifnull(sum(size) FILTER (NOT known AND place = 1), 0) AS inserted_amount
FROM statement_files
LEFT JOIN judged USING (file_id)
GROUP BY file_id
