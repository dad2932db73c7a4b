-- Each distinct statement line with its fields and its verdict.
WITH split AS (
    SELECT
        file_id, line_no, line_text, source_name, layout,
        MAP {
            'bank_a': ['date', 'out', 'in', 'description', 'balance'],
            'bank_b': ['date', 'in', 'out', 'description', 'balance'],
            'card_a': ['date', 'merchant', 'description', 'out'],
            'card_b': ['date', 'merchant', 'out', 'description'],
            'card_c': ['merchant', 'date', 'out']
        }[layout] AS header,
        regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+') AS is_record,
        [
            if(cell[2] = '"', replace(cell[3:-2], '""', '"'), cell[2:])
            FOR cell IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')
        ] AS cells
    FROM (SELECT DISTINCT * FROM statement_lines)
    LEFT JOIN statement_files USING (file_id)
), texts AS (
    SELECT
        *,
        trim(cells[list_position(header, 'date')], ' ') AS day_text,
        [
            trim(ifnull(cells[list_position(header, field)], ''), ' ')
            FOR field IN ['in', 'out', 'balance']
        ] AS number_texts,
        nullif(cells[list_position(header, 'merchant')], '') AS merchant_raw,
        nullif(cells[list_position(header, 'description')], '') AS description_raw
    FROM split
), typed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(day_text, '\d{8}') THEN try_strptime(day_text, '%Y%m%d')
            WHEN regexp_full_match(day_text, '\d{4}/\d{1,2}/\d{1,2}')
                THEN try_strptime(day_text, '%Y/%m/%d')
        END::DATE AS txn_date,
        [
            if(regexp_full_match(t, '-?(\d+|\d{1,3}(,\d{3})+)'), replace(t, ',', ''), NULL)::DOUBLE
            FOR t IN number_texts
        ] AS numbers
    FROM texts
)
SELECT
    *,
    0 - ifnull(numbers[2], 0) + ifnull(numbers[1], 0) AS amount,
    numbers[3] AS balance,
    CASE
        WHEN line_no = 1 OR regexp_full_match(line_text, ' *') THEN 'skipped'
        WHEN header IS NULL THEN 'unknown_layout'
        WHEN NOT is_record OR len(cells) <> len(header) THEN 'malformed'
        WHEN txn_date IS NULL THEN 'bad_date'
        WHEN number_texts[1:2] = ['', '']
            OR list_count(numbers[1:2]) < len([t FOR t IN number_texts[1:2] IF t <> ''])
            THEN 'bad_amount'
        ELSE 'accepted'
    END AS verdict
FROM typed
