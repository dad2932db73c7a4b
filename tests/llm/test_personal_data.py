"""PII sanitisation tests. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

from hearthbook.llm import personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, uses_python_udf

FRAGMENTS = [
    *"ann @ @ex.org . .com - + % _ é 😀 ( ) 0 7 255 256 0001 1.2. 10.0.0.1 +44 555".split(),
    *[
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
    ],
]


def digits_of(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = digits_of(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(digits_of(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_entities_match_reference_and_edge_case_texts_are_unchanged(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    pathological_texts = [
        "1" * 100_000 + ".2",
        "a" * 100_000 + " @",
        "1 " * 50_000,
        "+1" + " " * 100_000,
    ]
    rows = [
        *enumerate(texts),
        *enumerate(texts[:50]),
        (None, texts[0]),
        *enumerate(pathological_texts),
    ]
    rows += EDGE_CASE_ROWS
    sanitised_df = personal_data.sanitise(documents(spark, rows))
    actual = sanitised_df.collect()
    assert len(actual) == len(rows) and not uses_python_udf(sanitised_df)
    for row in actual:
        entities = [span[:3] for span in row.spans if span.kind in REFERENCE_DETECTORS]
        assert entities == (plain_spans(row.text) if row.text in texts else [])
        assert entities or (row.spans, row.sanitised) == ([], row.text)
    kind_counts = Counter(span.kind for row in actual for span in row.spans)
    assert min(kind_counts[kind] for kind in REFERENCE_DETECTORS) > 20


def test_identifying_terms_are_generalised_or_removed(spark):
    filler = "and so on " * 20
    rows = [
        (doc_id, f"write to karin at home {filler}{generate_text(doc_id, 5)}")
        for doc_id in range(60)
    ]
    rows += [
        (100, f"😀 write to Karlsvik at kv@example.org {filler}Karlsvik"),
        (101, "Zyxwell at home 10.1.2.3"),
        (102, "write to 10.1.2.3, to ZYXWELL"),
    ]
    changed_df = personal_data.sanitise(documents(spark, rows)).filter(
        "text != sanitised"
    )
    assert dict(changed_df.select("doc_id", "sanitised").collect()) == {
        100: f"😀 write to kar* at <email> {filler}kar*",
        101: "<removed> at home <ip>",
        102: "write to <ip>, to <removed>",
    }


def test_names_are_detected_and_counted_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 50
    rows = [(doc_id, f"from {filler}") for doc_id in range(60)]
    rows += [(100, f"from Zyxwell {filler}zw@example.org"), (101, "Quillby 10.1.2.3")]
    rows += [(doc_id, f"Quillby {filler}10.1.2.3") for doc_id in (102, 103, 104)]
    changed_rows = (
        personal_data.sanitise(documents(spark, rows))
        .filter("text != sanitised")
        .collect()
    )
    assert {row.doc_id: row.sanitised for row in changed_rows} == {
        100: f"from <removed> {filler}<email>",
        101: "<removed> <ip>",
        **dict.fromkeys((102, 103, 104), f"<removed> {filler}<ip>"),
    }
    assert {len(row.spans) for row in changed_rows} == {2}


def test_identifying_terms_match_brute_force_cooccurrence_counts(spark):
    rng = random.Random(1)
    addresses = [f"u{n}@example.org" for n in range(40)]
    weights = [1 / (1 + n) for n in range(40)]
    rows = [
        (
            doc_id,
            " ".join(
                [generate_text(doc_id), *rng.choices(addresses, weights, k=doc_id % 3)]
            ),
        )
        for doc_id in range(200)
    ]
    rows += rows[:20]

    def extract_entities(text: str) -> set[str]:
        return {text[start:end] for _, start, end in plain_spans(text)}

    counts = Counter()
    for _, text in rows:
        forms = {
            form for term in re.findall(r"\w+", text) for form in (term, f"{term[:3]}*")
        }
        counts.update(
            [*extract_entities(text), *forms, *product(extract_entities(text), forms)]
        )

    def discloses(form: str, entity: str) -> bool:
        information_content = math.log(len(rows) / counts[entity])
        return (
            1 + math.log(counts[entity, form] / counts[form]) / information_content
            >= 0.9
        )

    for row in personal_data.sanitise(documents(spark, rows)).collect():
        expected, entities = plain_spans(row.text), extract_entities(row.text)
        for term in re.finditer(r"\w+", generate_text(row.doc_id)):
            if disclosed := [
                entity for entity in entities if discloses(term[0], entity)
            ]:
                is_removed = any(
                    discloses(f"{term[0][:3]}*", entity) for entity in disclosed
                )
                expected.append(
                    ("removed" if is_removed else "generalised", *term.span())
                )
        assert [span[:3] for span in row.spans] == expected


def test_term_overlapping_entity_does_not_leak_entity_text(spark):
    rows = [(doc_id, "paid 411") for doc_id in range(60)] + [
        (100, "paid 4111111111111111x")
    ]
    actual = (
        personal_data.sanitise(documents(spark, rows)).filter("doc_id = 100").first()
    )
    assert actual.sanitised == "paid <removed>"


def test_non_entity_numbers_do_not_prevent_name_detection(spark):
    rows = [(doc_id, "exp 12/27, card via 999.1.1.1") for doc_id in range(60)]
    rows += [
        (100, "Zyxwell, exp 12/27, card 4111 1111 1111 1111"),
        (101, "10.1.2.3 via 999.1.1.1 Quillby"),
    ]
    changed_df = personal_data.sanitise(documents(spark, rows)).filter(
        "text != sanitised"
    )
    assert dict(changed_df.select("doc_id", "sanitised").collect()) == {
        100: "<removed>, exp 12/27, card <card>",
        101: "<ip> via 999.1.1.1 <removed>",
    }


def test_long_log_with_many_entities_and_identifying_terms_is_fully_sanitised(spark):
    padding = "and so on " * 13
    entry_ids = range(4000)
    log = "".join(f"zq{n}x at 10.0.{n // 256}.{n % 256} é {padding}" for n in entry_ids)
    rows = [(0, log), *((doc_id, "at é and so on") for doc_id in range(1, 50))]
    actual = personal_data.sanitise(documents(spark, rows)).filter("doc_id = 0").first()
    assert actual.sanitised == f"<removed> at <ip> é {padding}" * len(entry_ids)


def test_empty_input_returns_no_rows(spark):
    assert personal_data.sanitise(documents(spark, [])).isEmpty()
