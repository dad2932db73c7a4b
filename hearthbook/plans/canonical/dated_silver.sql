-- Silver with the days that its two date texts name, null where a text is unreadable.
WITH texts AS (
    SELECT txn_date AS written FROM silver_transactions
    UNION
    SELECT payment_due_date FROM silver_transactions
), pieces AS (
    SELECT written, regexp_extract(
        written,
        '(?s)^[[:space:]]*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?[[:space:]]*$',
        ['y', 'm', 'd']
    ) AS p
    FROM texts
), days AS (
    SELECT written, try_cast(
        nullif(p.y, '') || '-' || if(p.m = '', '1', p.m) || '-' || if(p.d = '', '1', p.d) AS DATE
    ) AS named_day
    FROM pieces
)
SELECT s.*, booked.named_day AS booked_on, due.named_day AS due_on
FROM silver_transactions s
LEFT JOIN days booked ON booked.written = s.txn_date
LEFT JOIN days due ON due.written = s.payment_due_date
