"""Ledger business rules, defined as data so that a deployment can override them."""

import tomllib
from dataclasses import dataclass
from datetime import date

from hearthbook.vocabulary import KINDS


@dataclass(frozen=True)
class InflowRule:
    """Reclassifies a bank inflow whose description contains a keyword or starts with a prefix.

    A rule with a ``review_reason`` also sends the row to the review queue, even when an earlier
    rule assigned the kind.
    """

    name: str
    kind: str
    keywords: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()
    review_reason: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS or self.kind == "expense":
            raise ValueError(
                f"Rule {self.name} cannot give an inflow the kind {self.kind!r}."
            )
        _validate_keywords(self.keywords, self.prefixes)


@dataclass(frozen=True)
class CategoryRule:
    """Assigns a category to an expense that matches any keyword and the account filters.

    Omitted conditions are ignored, so a rule with only a category matches every expense.
    """

    category: str
    in_description: tuple[str, ...] = ()
    in_merchant: tuple[str, ...] = ()
    source_type: str | None = None
    owner_scope: str | None = None

    def __post_init__(self) -> None:
        _validate_keywords(self.in_description, self.in_merchant)

    @property
    def has_keywords(self) -> bool:
        """Whether the rule has keywords. Fallback rules match on the account only."""
        return bool(self.in_description or self.in_merchant)


def _validate_keywords(*keyword_groups: tuple[str, ...]) -> None:
    """Reject empty keywords (which match every row) and bare strings (iterated per character)."""
    for keywords in keyword_groups:
        if not isinstance(keywords, tuple) or not all(keywords):
            raise ValueError(f"Expected a tuple of non-empty words, not {keywords!r}.")


# Statement keywords for salary and interest, securities accounts, and person-to-person payments.
INFLOW_RULES = (
    InflowRule(
        "INC",
        "income",
        keywords=(
            "給料振込",
            "賞与振込",
            "普通預金利息",
            "受取利子",
            "利子",
            "振込　ｶ)ﾏｸﾆｶ",
        ),
    ),
    InflowRule("INV", "investment", keywords=("楽天証券", "ﾗｸﾃﾝｼﾖｳｹﾝ")),
    InflowRule(
        "P2P",
        "internal_transfer",
        prefixes=("CT ",),
        keywords=("ことら",),
        review_reason="person_to_person_transfer",
    ),
)

# Keyword rules for food, transport, fixed costs and health, then fallbacks by account type.
_FOOD_KEYWORDS = (
    "スーパー",
    "コンビニ",
    "AEON",
    "イオン",
    "西友",
    "イトーヨーカドー",
    "まいばす",
    "マルエツ",
)
_HEALTH_KEYWORDS = ("病院", "薬局", "クリニック", "歯科")
CATEGORY_RULES = (
    CategoryRule("食費", in_description=_FOOD_KEYWORDS, in_merchant=_FOOD_KEYWORDS),
    CategoryRule(
        "交通",
        in_description=("電車", "JR", "メトロ", "バス", "タクシー", "ETC", "高速"),
        in_merchant=("JR", "メトロ", "バス", "タクシー", "ETC", "NEXCO"),
    ),
    CategoryRule(
        "固定費",
        in_description=(
            "電気",
            "ガス",
            "水道",
            "通信",
            "携帯",
            "家賃",
            "保険",
            "NHK",
            "サブスク",
        ),
        in_merchant=("東京電力", "東京ガス", "NTT", "KDDI", "SoftBank", "楽天モバイル"),
    ),
    CategoryRule("健康", in_description=_HEALTH_KEYWORDS, in_merchant=_HEALTH_KEYWORDS),
    CategoryRule("家族", source_type="card", owner_scope="family"),
    CategoryRule("生活", source_type="card", owner_scope="personal"),
    CategoryRule("生活", source_type="bank"),
    CategoryRule("生活"),
)

# Default subcategories for expenses without one: card usage, account expense, general expense.
SUBCATEGORY_BY_SOURCE_TYPE = {"card": "カード利用", "bank": "口座支出"}
GENERAL_SUBCATEGORY = "一般支出"

# Keywords for bank transactions that are neither spend nor income. The first match wins.
BANK_KEYWORD_BY_KIND = {
    "card_payment": "カード引落",
    "internal_transfer": "振替",
    "investment": "証券",
    "emoney_transfer": "チャージ",
    "fee": "手数料",
}


@dataclass(frozen=True)
class Policy:
    """The ledger's analysis window, classification rules and data quality thresholds.

    Rows dated before ``window_start`` stay in Silver for lineage only.
    """

    window_start: date = date(2025, 9, 1)
    inflow_rules: tuple[InflowRule, ...] = INFLOW_RULES
    category_rules: tuple[CategoryRule, ...] = CATEGORY_RULES
    max_unclassified_share: float = 0.2
    max_monthly_reviews: int = 20
    max_monthly_spend: float = 5_000_000

    def __post_init__(self) -> None:
        if len({rule.name for rule in self.inflow_rules}) < len(self.inflow_rules):
            raise ValueError("Each inflow rule needs a name of its own.")

    @classmethod
    def from_toml(cls, text: str) -> "Policy":
        """Parse a policy from TOML, using the defaults for omitted fields."""
        overrides = tomllib.loads(text)
        for name, rule_type in [
            ("inflow_rules", InflowRule),
            ("category_rules", CategoryRule),
        ]:
            if name in overrides:
                overrides[name] = tuple(
                    rule_type(**_lists_to_tuples(rule)) for rule in overrides[name]
                )
        return cls(**overrides)


def _lists_to_tuples(config: dict) -> dict:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in config.items()
    }


DEFAULT_POLICY = Policy()
