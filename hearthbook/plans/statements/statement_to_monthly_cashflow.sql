-- uses: statement_normalize
WITH transactions AS (
    SELECT DISTINCT ON (source_name, txn_date, amount, transaction_kind, joined_texts)
        *,
        concat(merchant_raw, '||', description_raw) AS joined_texts,
        if(source_type = 'bank' AND amount > 0, ifnull(description_raw, ''), '') AS credit_text,
        starts_with(credit_text, 'CT ') OR contains(credit_text, 'ことら') AS from_person
    FROM statement_normalize
    WHERE txn_date >= '2025-09-01'
    ORDER BY source_type, merchant_raw, description_raw
)
SELECT
    household_id,
    strftime(txn_date, '%Y-%m') AS year_month,
    -- Wording of pay and interest, then of securities accounts.
    ifnull(sum(amount) FILTER (
        regexp_matches(credit_text, '給料振込|賞与振込|普通預金利息|受取利子|利子|振込　ｶ\)ﾏｸﾆｶ')
        OR transaction_kind = 'income'
            AND NOT (regexp_matches(credit_text, '楽天証券|ﾗｸﾃﾝｼﾖｳｹﾝ') OR from_person)
    ), 0) AS income_amount,
    ifnull(sum(abs(amount)) FILTER (is_spend_target), 0) AS real_spend_amount,
    income_amount - real_spend_amount AS net_cashflow,
    count(*) AS txn_count,
    count(*) FILTER (needs_review_flag OR from_person) AS review_count
FROM transactions
JOIN source_accounts USING (source_name)
GROUP BY 1, 2
