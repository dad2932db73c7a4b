"""Detect secrets in text using an Aho-Corasick prefilter, anchored regexes and checksum validation.

A single automaton finds the keywords of all rules in one pass, and each rule's regex is tried only
where one of its keywords starts. Hex strings have no keyword, so they are found by searching for
runs of zeros in a copy of the text with hex digits mapped to zero. Formats with an embedded
checksum are reported only if it is valid, which filters out placeholders and false positives.

The scan is a row-wise map with no shuffle: every row gets its own result, regardless of other
columns, and empty input gives empty output. Null text is treated as empty, and long texts are
scanned in full in linear time. Spans with the same start offset are returned in rule order.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, transform

from hearthbook.llm.support.spans import replace_spans, redaction_tag

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Bech32 alphabet and checksum generator coefficients (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


def ends_in_crc32(token: str) -> bool:
    """Return whether the last six characters are the base62 CRC-32 of the data after the prefix."""
    body = token.partition("_")[2]
    checksum = sum(
        _BASE62.index(digit) * 62**power for power, digit in enumerate(body[:-7:-1])
    )
    return checksum == crc32(body[:-6].encode())


def is_bech32(token: str) -> bool:
    """Return whether the Bech32 checksum over the token's prefix and data is valid."""
    prefix, _, data = token.lower().rpartition("1")
    prefix_bytes = prefix.encode()
    values = [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
    ]
    remainder = 1
    for value in [*values, *map(_BECH32.index, data)]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            remainder ^= coefficient * (overflow >> bit & 1)
    return remainder == 1


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Its matches are leftmost and non-overlapping.

    Every match of ``pattern`` must start with one of the ``keywords``, given in lowercase. A rule
    without keywords is tried at runs of ``min_length`` hex digits. A match is discarded if its last
    capture group (or the whole match, if there are no groups) is shorter than ``min_length``, or if
    ``is_valid`` rejects it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] | None = None


# Provider-agnostic credential patterns.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=12,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", (), r"[0-9a-f]+", min_length=16),
)

# Published formats for specific tokens and keys.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        is_valid=ends_in_crc32,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", is_valid=ends_in_crc32),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}\b",
        is_valid=is_bech32,
    ),
    Rule("slack", ("xoxb-", "xoxp-"), r"\bxox[bp]-[0-9]{10,13}-[A-Za-z0-9-]{20,}"),
    Rule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    Rule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secret_spans(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Return the secrets in the text as (kind, start, end) spans, sorted by start.

    Offsets are in code points, and ``end`` is exclusive.
    """

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _SecretScanner(rules)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [scanner.spans(text.as_py() or "") for text in texts], pa.list_(span_type)
        )

    return arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def redact(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``secrets`` and the ``redacted`` text, overwriting any existing columns with those names.

    Each secret is replaced with its kind in angle brackets. Null text and text without secrets are
    unchanged.
    """
    tagged_spans = transform(
        "secrets",
        lambda span: span.withField("replacement", redaction_tag(span["kind"])),
    )
    return docs.withColumn("secrets", find_secret_spans(text, rules)).withColumn(
        "redacted", replace_spans(col(text), tagged_spans)
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                entries = self.keywords.get(keyword, ())
                self.keywords.add_word(keyword, (*entries, (rule_index, len(keyword))))
        self.keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        findings = []
        last_match_end = [0] * len(self.rules)
        for start, rule_index in sorted(self._hits(text)):
            match = start >= last_match_end[rule_index] and self.patterns[
                rule_index
            ].match(text, start)
            if not match:
                continue
            rule, last_match_end[rule_index] = self.rules[rule_index], match.end()
            if len(match[match.re.groups]) < rule.min_length:
                continue
            if rule.is_valid is None or rule.is_valid(match[0]):
                findings.append((rule.kind, start, match.end()))
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, rule index) for each candidate match."""
        # Encode one byte per code point so offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for end_index, entries in (
            self.keywords.iter(ascii_bytes.lower().decode()) if self.keywords else ()
        ):
            yield from (
                (end_index + 1 - length, rule_index) for rule_index, length in entries
            )
        hex_masked = ascii_bytes.translate(_HEX_TO_ZERO_TABLE)
        for rule_index, rule in enumerate(self.rules):
            zero_run, start = b"0" * rule.min_length, 0
            while (
                not rule.keywords and (start := hex_masked.find(zero_run, start)) >= 0
            ):
                yield start, rule_index
                start += len(zero_run)
