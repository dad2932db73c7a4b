"""Secret detection and redaction tests. All credentials are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

from hearthbook.llm import secret_scan
from tests.llm.corpora import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apiKey toKen secretoken AKIA akia é 😀".split(),
    *[
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "deadbeef",
        "0123456789",
        "ABCDEFGH",
        "x/y+z",
    ],
]


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(secret_scan.GENERIC_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[match.re.groups]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def with_crc32(prefix: str, body: str) -> str:
    alphabet = digits + ascii_uppercase + ascii_lowercase
    checksum = crc32(body.encode())
    return (
        prefix
        + body
        + "".join(alphabet[checksum // 62**power % 62] for power in range(5, -1, -1))
    )


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(1500)]
    rows += [*EDGE_CASE_ROWS, (1, "token" * 50_000 + "=" + "f" * 200_000)]
    actual = secret_scan.redact(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert all(row.secrets == plain_spans(row.text) for row in actual)
    assert all(row.redacted == row.text for row in actual if not row.secrets)
    kind_counts = Counter(span.kind for row in actual for span in row.secrets)
    assert len(kind_counts) == 3 and min(kind_counts.values()) > 20


def test_tokens_require_valid_checksum_and_overlaps_are_redacted_once(spark):
    token = with_crc32("ghp_", "MadeUpForThisTestMadeUpForThis")
    expected = {
        f"😀 {token}.": "😀 <github>.",
        token.replace("Test", "Tost"): token.replace("Test", "Tost"),
        with_crc32("npm_", "NotARealTokenNotARealTokenNotA"): "<npm>",
        'a token = "0123456789abcdef01" b': 'a <assign>" b',
        "AKIAMADEUPFORTESTS and secret=short": "<access> and secret=short",
    }
    redacted_df = secret_scan.redact(documents(spark, list(enumerate(expected))))
    assert dict(redacted_df.select("text", "redacted").collect()) == expected


def test_redacting_long_log_preserves_non_secret_characters(spark):
    lines = [f"\ufeff😀 é {n} %s\n" for n in range(20_000)]
    log = "".join(line % f"{n:032x}" for n, line in enumerate(lines))
    (actual,) = (
        secret_scan.redact(documents(spark, [(1, log)])).select("redacted").first()
    )
    assert actual == "".join(line % "<hex>" for line in lines)


def test_bech32_matches_published_test_vectors():
    assert secret_scan.is_bech32("A12UEL5L")
    assert secret_scan.is_bech32("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not secret_scan.is_bech32("A12UEL5M")


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.redact(documents(spark, [])).collect() == []
