"""Random input tables with frequent edge-case values and collisions on every key.

All data is synthetic, and much of the text is deliberately malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

from hearthbook.operators.statement_parsing import LAYOUTS
from hearthbook.vocabulary import KINDS
from tests.builders import account, bank_txn, make_statement_lines, txn, upload

ACCOUNTS = [
    f"{kind}_{i}" for i in range(1, 5) for kind in ("bank", "bank_joint", "card")
]
RUN_STARTS = {
    "run_1": datetime(2025, 10, 1, 23, 30),
    "run_2": datetime(2025, 12, 31, 23, 59, 59),
    "run_3": datetime(2026, 1, 1),
    "manual-9": datetime(2026, 2, 1, 8),
    "manual-10": datetime(2026, 2, 1, 8),
    "run_4": datetime(2026, 4, 1),
    "Run_5": datetime(2026, 4, 20, 0, 30),
}
EDGE_CASE_IDS = [
    None,
    None,
    None,
    "",
    "  ",
    "0",
    "0",
    "\t",
    "　",
    " t1 ",
    "T1",
    "😀",
    "～",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "2025/10/01",
        "20251001",
        "2026-02-30",
        "2025-13-01",
        "+2025-10-01",
    ),
    *(
        "12025-10-01",
        "2025-10-01x",
        "2025-10T1",
        "２０２５-10-01",
        "2025-8-31",
        "2025",
        "2026",
    ),
    *(
        "2025-9",
        "2025-9-1",
        " 2025-10-02\t",
        "2025-10-3T9:00",
        "2025-10-03 x\ny",
        "2031-01-01",
    ),
]
AMOUNTS = [
    1000.0,
    1000.0,
    -1000.0,
    2500.0,
    80.5,
    0.0,
    None,
    2.0**-14,
    1.25e7,
    -9999999.0,
]
MERCHANTS = [
    *(
        None,
        None,
        "",
        " ",
        "ミドリスーパー",
        "ﾐﾄﾞﾘｽｰﾊﾟｰ",
        "ミドリ　スーパー ",
        "ミドリスーパ",
    ),
    *(
        "Cafe Luna",
        "ＣＡＦＥ  ＬＵＮＡ",
        "Cafe Lina",
        "cafelin",
        "NEXCO",
        "電車屋",
        "𠮷田",
        "a||b",
        "50% .*",
    ),
]
DESCRIPTIONS = [
    *(
        None,
        None,
        "",
        "給料振込",
        "CT 給料振込",
        "CT タロウ",
        "xCT タロウ",
        "ことら 楽天証券",
    ),
    *(
        "振込　ｶ)ﾏｸﾆｶ",
        "振替",
        "カード引落",
        "チャージ",
        "家賃",
        "NEXCO",
        '歯科\n"x"',
        "長" * 3000,
    ),
]
VALUES_BY_COLUMN = {
    "source_name": [*ACCOUNTS, *["card_1"] * 6, None, "unlisted", "Card_1"],
    "source_type": [
        "bank",
        "bank",
        "card",
        "card",
        "Bank",
        "CARD",
        "card ",
        "wallet",
        None,
    ],
    "merchant_raw": MERCHANTS,
    "description_raw": DESCRIPTIONS,
    "transaction_kind": [
        *KINDS,
        *["expense"] * 8,
        "internal_transfer",
        "Expense",
        "missing",
        None,
    ],
    "direction": [
        "outflow",
        "outflow",
        "outflow",
        "inflow",
        "INFLOW",
        "inflow ",
        "unknown",
        None,
    ],
    "owner_scope": ["family", "personal", "Family", "unknown", "", None],
    "category_lv1": [
        "その他",
        "その他",
        "その他",
        "未分類",
        "",
        None,
        None,
        "食費",
        "娯楽",
        " ",
    ],
    "category_lv2": [None, None, "", "外食"],
    "data_completeness_status": [
        "complete",
        "complete",
        "complete",
        "partial",
        "Complete",
        None,
    ],
    "statement_month": [
        "2025-10",
        "2026-01",
        "2025-13",
        "2025-1",
        "2025-10\n",
        "unknown",
        None,
    ],
    "funding_account": ["bank_1", "bank_2", "unlisted", None],
    "payment_due_date": ["2025-10-03", "2025-10-3", "2025-11-02", "未定", None],
    "needs_review_flag": [True, False, False, None],
    "review_reason": [
        "rule_not_confident",
        "merchant_unclear",
        "unspecified",
        "",
        None,
    ],
    "is_spend_target": [True, True, False, None],
    "run_id": [*RUN_STARTS, "unlisted", None],
    "amount": AMOUNTS,
}
VALID_DATES = ["2026/1/5", "2026/02/02", "20260103"]
CSV_FIELDS = {
    "day": [*VALID_DATES * 4, " 2026/1/31 ", '"2025/8/1"', "2026/2/30", ""],
    "money_out": [
        "1000",
        "1000",
        '"1,000"',
        " 2500 ",
        "-80",
        "-0",
        "",
        " ",
        '"10,00"',
        "1.5",
        "１",
    ],
    "money_in": ["", "", "", "", "", "1000", '"12,500,000"', "x"],
    "balance": ["5000", "4000", '"3,000"', "-1", "", "n/a"],
    "merchant": [
        "ミドリスーパー",
        "Cafe Luna",
        '"a,""b"""',
        "",
        '""',
        " ",
        'a"b',
        '"open',
    ],
    "description": [
        "給料振込",
        "CT タロウ",
        "振替 手数料",
        "カード引落",
        "楽天証券",
        "チャージ",
        "",
        '"x"y',
    ],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = Random(seed)
    files, lines = _generate_statements(rng)
    start_times = {**RUN_STARTS, "idle": datetime(2025, 9, 1)}
    runs = [
        {"run_id": run, "started_at": ts, "status": "failed"}
        for run, ts in start_times.items()
    ]
    return {
        "silver_transactions": _add_duplicates(
            rng, _generate_edge_case_rows(rng) + _generate_recurring_rows(rng)
        ),
        "source_accounts": _accounts(rng),
        "ingest_runs": runs,
        "statement_files": files,
        "statement_lines": _add_duplicates(rng, lines),
        "review_decisions": _add_duplicates(rng, _decisions(rng)),
        "proposed_rules": _generate_rules(rng),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 3)
    return rng.sample(rows, len(rows))


def _generate_edge_case_rows(rng: Random) -> list[dict]:
    """Sample edge-case values independently, adding a near-duplicate with one column resampled."""
    rows = []
    for _ in range(1500):
        txn_date = date(2025, 8, 1) + timedelta(
            30.5 * rng.randrange(9) + rng.randrange(5)
        )
        row = {
            name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()
        } | {
            "txn_id": rng.choice([f"t{rng.randrange(900)}", rng.choice(EDGE_CASE_IDS)]),
            "txn_date": rng.choice([*[str(txn_date)] * 6, rng.choice(EDGE_CASE_DATES)]),
            "matched_group_id": rng.choice([*[None, ""] * 20, f"g{rng.randrange(12)}"]),
        }
        column = rng.choice(list(VALUES_BY_COLUMN))
        rows += [row, row | {column: rng.choice(VALUES_BY_COLUMN[column])}]
    return rows


def _generate_recurring_rows(rng: Random) -> list[dict]:
    """Generate monthly charges, refunds and transfers, which random sampling rarely produces."""
    rows = []
    for month in range(8):
        charge_date = date(2025, 9, 3) + timedelta(30.5 * month)
        for name, max_amount in [
            ("card_2", 1500.0),
            ("card_3", 1501.0),
            ("card_5", 1300.0),
        ]:
            amount = [1000.0, 1200.0, max_amount][month % 3]
            charge = {"source_name": name, "merchant_raw": "gym", "amount": amount}
            rows.append(txn(f"{name}-{month}", txn_date=str(charge_date), **charge))
            refund_date = charge_date + timedelta(rng.choice([0, 1, 90, 91]))
            rows.append(
                txn(txn_date=str(refund_date), transaction_kind="refund", **charge)
            )
    rows.append(
        txn("splurge", source_name="card_5", amount=90_000.0, needs_review_flag=True)
    )
    for i in range(120):
        leg = {
            "source_name": rng.choice(
                ["bank_1", "bank_1", "bank_joint_1", "card_1", "bank_2"]
            ),
            "direction": rng.choice(["inflow", "outflow"]),
            "txn_date": f"2025-11-{rng.randint(1, 12)}",
        }
        rows.append(bank_txn(f"leg{i}", transaction_kind="internal_transfer", **leg))
    return rows


def _accounts(rng: Random) -> list[dict]:
    return [
        account(
            name,
            household_id=int(name[-1]),
            owner_scope=rng.choice(["family", "personal", None]),
            funding_account=f"bank_{name[-1]}" if name.startswith("card") else None,
            opened_on=rng.choice([None, date(2020, 1, 1), date(2025, 11, 30)]),
            closed_on=rng.choice([None, None, date(2026, 2, 1), date(2025, 1, 1)]),
        )
        for name in [*ACCOUNTS, "card_5", "bank_idle_6"]
    ]


def _generate_statements(rng: Random) -> tuple[list[dict], list[dict]]:
    files = [upload(900), upload(901)]
    lines = make_statement_lines(999, "2026/1/5,1,,unlisted file,1", "")
    for file_id in range(1, 41):
        layout = rng.choice(list(LAYOUTS))
        csv_lines = [
            ",".join(rng.choice(CSV_FIELDS[field]) for field in LAYOUTS[layout].fields)
            for _ in range(rng.randrange(40))
        ]
        csv_lines += rng.sample(
            ["", "  ", "\t", "合計,,3500,", "2026/1/5", ",,,,,,"], 2
        )
        source = rng.choice(["bank_1", "bank_2", "card_1", "unlisted"])
        files.append(
            upload(file_id, rng.choice([*[layout] * 9, layout.upper()]), source, day=2)
        )
        lines += make_statement_lines(file_id, *csv_lines)
        if file_id % 3 == 0:
            files.append(upload(100 + file_id, layout, source, day=rng.randint(1, 3)))
            lines += make_statement_lines(
                100 + file_id, *rng.choice([csv_lines, csv_lines, csv_lines[:-3]])
            )
    return files, lines


def _decisions(rng: Random) -> list[dict]:
    timestamps = [
        datetime(2026, 1, 1),
        datetime(2026, 4, 30, 23, 59),
        datetime(2026, 5, 1),
    ]
    return [
        {
            "decision_id": decision_id,
            "txn_id": rng.choice(
                [*[f"t{rng.randrange(1000)}"] * 4, rng.choice(EDGE_CASE_IDS)]
            ),
            "decided_at": rng.choice(timestamps),
            "decided_kind": rng.choice(
                [*KINDS, "unknown", "expense", "Expense", "", None]
            ),
            "decided_category": rng.choice(["交際", "", None]),
        }
        for decision_id in range(600)
    ]


def _generate_rules(rng: Random) -> list[dict]:
    keywords = [
        "Cafe",
        "cafe",
        "a",
        "𠮷",
        "ｽｰﾊﾟｰ",
        ".*",
        "%",
        "||",
        " ",
        "タロウ",
        "長長",
        "",
        None,
    ]
    return [
        {
            "rule_id": rule_id,
            "priority": rng.randrange(3),
            "keyword": rng.choice(keywords),
            "match_field": rng.choice(
                ["merchant", "description", "both", "both", "Both"]
            ),
            "category_lv1": rng.choice(["生活", "家族", "娯楽"]),
            "enabled": rng.choice([True, True, True, False, None]),
        }
        for rule_id in range(50)
    ]
