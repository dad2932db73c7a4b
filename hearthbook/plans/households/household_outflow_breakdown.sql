-- uses: household_ledger
SELECT
    household_id,
    year_month,
    sum(money) AS raw_outflow,
    sum(if(is_spend_target, money, 0)) AS real_spend,
    sum(if(transaction_kind = 'card_payment', money, 0)) AS card_payment,
    sum(if(transaction_kind = 'internal_transfer', money, 0)) AS internal_transfer,
    sum(if(transaction_kind = 'investment', money, 0)) AS investment,
    sum(if(transaction_kind = 'emoney_transfer', money, 0)) AS emoney_transfer,
    sum(if(transaction_kind = 'fee', money, 0)) AS fee,
    raw_outflow - real_spend - card_payment - internal_transfer - investment - emoney_transfer - fee
        AS other_outflow
FROM (SELECT *, ifnull(amount_abs, 0) AS money FROM household_ledger)
WHERE lower(direction) = 'outflow'
GROUP BY household_id, year_month
