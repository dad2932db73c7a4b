-- uses: ranked_copies
-- Every copy with the rules that fit it and, as new_*, what they make of it.
WITH facts AS (
    SELECT
        *,
        transaction_kind IS NOT DISTINCT FROM 'expense' AS spent,
        lower(direction) IS NOT DISTINCT FROM 'inflow' AS arrived,
        lower(source_type) AS account_type,
        if(arrived AND account_type = 'bank', coalesce(description_raw, ''), '') AS credit_text,
        starts_with(credit_text, 'CT ') OR contains(credit_text, 'ことら') AS from_person,
        concat(description_raw, chr(10), merchant_raw) AS both_texts
    FROM ranked_copies
), fitted AS (
    SELECT
        *,
        -- Wording of pay and interest, then of securities accounts.
        list_position([
            regexp_matches(credit_text, '給料振込|賞与振込|普通預金利息|受取利子|利子|振込　ｶ\)ﾏｸﾆｶ'),
            regexp_matches(credit_text, '楽天証券|ﾗｸﾃﾝｼﾖｳｹﾝ'),
            from_person,
            spent AND arrived,
            true
        ], true) AS kind_rule_no,
        -- A loaded category; keywords of food, transport, fixed costs and health; the account.
        if(spent, list_position([
            category_lv1 <> '' AND category_lv1 <> 'その他',
            regexp_matches(both_texts, 'スーパー|コンビニ|AEON|イオン|西友|イトーヨーカドー|まいばす|マルエツ'),
            regexp_matches(description_raw, '電車|JR|メトロ|バス|タクシー|ETC|高速')
                OR regexp_matches(merchant_raw, 'JR|メトロ|バス|タクシー|ETC|NEXCO'),
            regexp_matches(description_raw, '電気|ガス|水道|通信|携帯|家賃|保険|NHK|サブスク')
                OR regexp_matches(merchant_raw, '東京電力|東京ガス|NTT|KDDI|SoftBank|楽天モバイル'),
            regexp_matches(both_texts, '病院|薬局|クリニック|歯科'),
            account_type = 'card' AND owner_scope = 'family',
            account_type = 'card' AND owner_scope = 'personal',
            account_type = 'bank',
            true
        ], true), 0) AS rule_no
    FROM facts
)
SELECT
    *,
    ['INC', 'INV', 'P2P', 'mislabelled', 'none'][kind_rule_no] AS kind_rule,
    ['income', 'investment', 'internal_transfer', 'income', transaction_kind][kind_rule_no]
        AS new_kind,
    spent AND NOT arrived AND is_spend_target IS DISTINCT FROM false AS new_spend,
    from_person OR (needs_review_flag IS TRUE AND NOT (
        spent AND (arrived OR review_reason IS NOT DISTINCT FROM 'rule_not_confident')
    )) AS new_flag,
    if(from_person, 'person_to_person_transfer', review_reason) AS new_reason,
    coalesce(
        [NULL, '食費', '交通', '固定費', '健康', '家族', '生活', '生活', '生活'][rule_no],
        category_lv1,
        'その他'
    ) AS new_lv1,
    if(spent, coalesce(
        nullif(category_lv2, ''), MAP {'card': 'カード利用', 'bank': '口座支出'}[account_type], '一般支出'
    ), category_lv2) AS new_lv2
FROM fitted
