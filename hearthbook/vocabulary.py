"""Column names and constants shared by all layers of the ledger."""

DEDUP_KEY = "canonical_dedup_key"
MONTH = "year_month"
HOUSEHOLD = "household_id"

# The documented transaction kinds, and the subset that moves money but does not count as spend.
KINDS = (
    "income",
    "expense",
    "internal_transfer",
    "card_payment",
    "investment",
    "emoney_transfer",
    "refund",
    "fee",
    "unknown",
)
NON_SPEND_KINDS = tuple(
    kind for kind in KINDS if kind not in ("income", "expense", "unknown")
)

DIRECTIONS = ("inflow", "outflow")
SOURCE_TYPES = ("bank", "card")
OWNER_SCOPES = ("family", "personal")

# The two catch-all categories: "other" and "unclassified".
OTHER_CATEGORY = "その他"
UNCLASSIFIED_CATEGORY = "未分類"

# The two semantic issues flagged by the QA stage.
INFLOW_AS_EXPENSE = "expense_inflow_anomaly"
NON_SPEND_AS_SPEND = "excluded_kind_marked_spend"
QA_ISSUES = (INFLOW_AS_EXPENSE, NON_SPEND_AS_SPEND)

# Builds write to the stable name plus this suffix; cutover points the stable name at that table.
BUILD_SUFFIX = "_v2"

# The table group that stores builds, and its classified ledger, which includes the rule evidence.
BUILD_TABLE_GROUP = "gold_build"
CLASSIFIED_TABLE = f"canonical_classified{BUILD_SUFFIX}"
