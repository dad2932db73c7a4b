-- The kinds that move money without being spend.
SELECT unnest(
    ['internal_transfer', 'card_payment', 'investment', 'emoney_transfer', 'refund', 'fee']
) AS kind
