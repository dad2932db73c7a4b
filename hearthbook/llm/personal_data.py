"""Redact personal data (PII) and the terms that disclose it (Sánchez and Batet, 2016).

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone
numbers. Masking these is not enough when a co-occurring name rarely appears anywhere else. So for
each entity and each term in the same document, at any distance, pointwise mutual information (PMI)
is computed from corpus-wide document frequencies. Dividing PMI by the entity's information content
gives the fraction of the entity that the term discloses. A term that reaches the threshold is
generalised to its prefix if the prefix stays below the threshold, and is removed otherwise. This
applies to every occurrence in each document containing both the term and the entity. Documents
without entities are unchanged. Only built-in Spark functions are used.

Null text has no spans and stays null. Long texts are not truncated. Every input row produces an
output row, duplicate rows get identical results, and ids may be null or duplicated. Empty input
gives empty output. Other columns are passed through, regardless of their names.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    listagg,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    signum,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from hearthbook.functions.choices import first_match
from hearthbook.llm.support import bloom
from hearthbook.llm.support.spans import replace_spans, redaction_tag
from hearthbook.llm.support.text import ascii_lower, document_key
from hearthbook.operators.groups import first_per_group
from hearthbook.sources.folders import materialize

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}++"
_PREFIX_TRIE_DEPTH = 2
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)


@dataclass(frozen=True)
class Thresholds:
    """Settings for term sanitisation.

    A term is sanitised if the fraction of an entity's information it discloses is at least
    ``max_disclosure``. A generalised term keeps its first ``stem_length`` characters.
    """

    max_disclosure: float = 0.9
    stem_length: int = 3


@dataclass(frozen=True)
class _EntityDetector:
    """Detection rule for one entity kind. ``hint`` is a cheap regex prefilter for ``pattern``."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10
    return length(_extract_digits(value)).between(13, 19) & (checksum == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid deep recursion on very long runs of letters or digits.
_ENTITY_DETECTORS = {
    "email": _EntityDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        ascii_lower,
    ),
    "ip": _EntityDetector(
        r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address, ascii_lower
    ),
    "card": _EntityDetector(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    "phone": _EntityDetector(
        r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}

ENTITY_KINDS = tuple(_ENTITY_DETECTORS)


def sanitise(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``spans`` and the ``sanitised`` text, overwriting any existing columns with those names.

    A span is (kind, start, end, replacement). Entity spans come first, ordered by kind and start,
    followed by sensitive term spans of kind ``generalised`` or ``removed``. A Bloom filter lets
    documents without spans bypass the shuffle.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        document_key(doc_id, text).alias("key"),
        col(text).alias("text"),
    )
    findings = materialize(
        _find_pii_spans(keyed_docs.select("key", "text"), thresholds)
    )
    clean_docs, candidates = bloom.split(
        keyed_docs.drop("text"), "key", bloom.build_filter(findings, "key")
    )
    annotated_docs = candidates.join(findings, "key", "left").unionByName(
        clean_docs, allowMissingColumns=True
    )

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = when(left.start != right.start, left.start - right.start)
        return signum(start_diff.otherwise(right.end - left.end)).cast("int")

    spans = coalesce("spans", array().cast(_SPANS_SCHEMA))
    sanitised = replace_spans(col("row")[text], array_sort(spans, compare_spans))
    output_row = col("row").withField("spans", spans).withField("sanitised", sanitised)
    return annotated_docs.select(output_row.alias("row")).select("row.*")


def _find_pii_spans(texts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the ``spans`` to redact per document ``key``, omitting documents with none."""
    mentions = materialize(_find_entity_mentions(texts))
    sensitive_terms = materialize(_find_sensitive_terms(texts, mentions, thresholds))
    _, candidates = bloom.split(
        texts, "key", bloom.build_filter(sensitive_terms, "key")
    )
    # Search each document for only its own sensitive terms to avoid shuffling its other words.
    patterns = _build_term_patterns(sensitive_terms)
    term_spans = (
        _extract_matches(
            candidates.join(patterns, "key"), {"term": (lit(True), col("pattern"))}
        )
        .withColumn("term", ascii_lower("value"))
        .drop("kind")
        .join(sensitive_terms, ["key", "term"])
    )
    fields = ["kind", "start", "end", "replacement"]
    entity_spans = mentions.withColumn("replacement", redaction_tag(col("kind")))
    rank = first_match(
        [(col("kind") == kind, i) for i, kind in enumerate(_ENTITY_DETECTORS)],
        len(_ENTITY_DETECTORS),
    )
    ranked_span = struct(rank.alias("rank"), "start", struct(*fields).alias("span"))
    spans = entity_spans.select("key", *fields).union(term_spans.select("key", *fields))
    return (
        _resolve_entity_overlaps(spans)
        .groupBy("key")
        .agg(sort_array(collect_list(ranked_span))["span"].alias("spans"))
    )


def _resolve_entity_overlaps(spans: DataFrame) -> DataFrame:
    """Drop term spans contained in an entity span, since masking the entity already covers them.

    A term that extends into an entity is marked ``removed``, because its prefix could leak part of
    the entity. Terms never overlap each other, so any span that overlaps a term is an entity.
    """
    is_term = ~col("kind").isin(*_ENTITY_DETECTORS)
    window = Window.partitionBy("key").orderBy("start", desc("end"), is_term)
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlaps_entity = is_term & (col("next_start") < col("end"))
    removed = lit("removed")
    return (
        spans.withColumns(
            {"masked_to": max_prev_end, "next_start": lead("start").over(window)}
        )
        .filter(~is_term | isnull("masked_to") | (col("masked_to") < col("end")))
        .withColumn(
            "replacement",
            when(overlaps_entity, redaction_tag(removed)).otherwise(col("replacement")),
        )
        .withColumn("kind", when(overlaps_entity, removed).otherwise(col("kind")))
        .select(spans.columns)
    )


def _build_term_patterns(sensitive_terms: DataFrame) -> DataFrame:
    """Build a regex ``pattern`` per ``key`` that matches any of its terms as a whole word.

    The regex is structured as a prefix trie, so each word is compared with only a few terms.
    """
    branches = sensitive_terms.repartition("key").select(
        "key", "term", lit("").alias("rest")
    )
    for prefix_length in range(_PREFIX_TRIE_DEPTH, -1, -1):
        alternation = listagg(
            concat(substr("term", lit(prefix_length + 1)), "rest"), "|"
        )
        branches = branches.groupBy(
            "key", F.left("term", lit(prefix_length)).alias("term")
        ).agg(concat(lit("(?:"), alternation, lit(")")).alias("rest"))
    word_pattern = format_string(
        f"(?<!{_TERM_CHAR_PATTERN})(?i:%s)(?!{_TERM_CHAR_PATTERN})", "rest"
    )
    return branches.select("key", word_pattern.alias("pattern"))


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return each valid match, with a hash of its kind and normalised value as ``entity``."""

    def dispatch_by_kind(
        get_fn: Callable[[_EntityDetector], Callable[[Column], Column]],
    ) -> Column:
        results = {
            kind: get_fn(detector)(col("value"))
            for kind, detector in _ENTITY_DETECTORS.items()
        }
        return first_match(
            (col("kind") == kind, result) for kind, result in results.items()
        )

    searches = {
        kind: (col("text").rlike(detector.hint), lit(detector.pattern))
        for kind, detector in _ENTITY_DETECTORS.items()
    }
    return (
        _extract_matches(texts, searches)
        .filter(dispatch_by_kind(lambda detector: detector.is_valid))
        .withColumn(
            "entity",
            xxhash64("kind", dispatch_by_kind(lambda detector: detector.identity)),
        )
        .select("key", "copies", "kind", "start", "end", "entity")
    )


def _extract_matches(
    texts: DataFrame, searches: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per regex match in each distinct document.

    ``searches`` maps each kind to a (condition, pattern) pair. Spark does not return match offsets,
    so they are derived from a running sum of the lengths of the matches and the gaps between them.
    ``copies`` is the number of times the document occurs in the input.
    """

    def search(kind: str, condition: Column, pattern: Column) -> Column:
        values = regexp_extract_all("text", pattern, 0).alias("value")
        gaps = split("text", pattern).alias("before")
        return when(condition, struct(lit(kind).alias("kind"), values, gaps))

    results = array_compact(
        array(*(search(kind, *spec) for kind, spec in searches.items()))
    )
    matches = (
        texts.select("key", inline(results))
        .select("key", "kind", posexplode(arrays_zip("value", "before")))
        .filter("col.value IS NOT NULL")
        .select("key", "kind", "pos", "col.value", length("col.before").alias("gap"))
    )
    window = Window.partitionBy("key", "kind").orderBy("pos")
    return (
        matches.groupBy(*matches.columns)
        .agg(count("*").alias("copies"))
        .withColumn("end", F.sum(col("gap") + length("value")).over(window))
        .withColumn("start", col("end") - length("value"))
    )


def _find_sensitive_terms(
    texts: DataFrame, mentions: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the terms to sanitise per document, with their span ``kind`` and ``replacement``."""

    def stem(term: Column) -> Column:
        return concat(F.left(term, lit(thresholds.stem_length)), lit("*"))

    forms = explode(concat("terms", array_distinct(transform("terms", stem)))).alias(
        "form"
    )
    entities = materialize(_aggregate_entities(mentions))
    _, candidates = bloom.split(texts, "key", bloom.build_filter(entities, "key"))
    terms = _extract_terms("text").alias("terms")
    candidate_terms = materialize(
        first_per_group(candidates.select("key", terms), ["key"], ["key"])
    )
    sensitive_forms = _filter_by_disclosure(
        entities,
        candidate_terms.select("key", forms),
        texts.select(terms).select(forms),
        texts.count(),
        thresholds.max_disclosure,
    )
    is_stem = col("form").endswith("*")
    sensitive_stems = sensitive_forms.filter(is_stem).selectExpr(
        "key", "entity", "form AS stem", "'removed' AS kind"
    )
    redactions = (
        sensitive_forms.filter(~is_stem)
        .withColumnRenamed("form", "term")
        .withColumn("stem", stem(col("term")))
        .join(sensitive_stems, ["key", "entity", "stem"], "left")
        .withColumn("replacement", coalesce(redaction_tag(col("kind")), "stem"))
        .fillna({"kind": "generalised"})
    )
    # A term that discloses several entities is removed if its stem discloses any of them.
    strictest_redactions = first_per_group(redactions, ["key", "term"], [desc("kind")])
    return strictest_redactions.select("key", "term", "kind", "replacement")


def _aggregate_entities(mentions: DataFrame) -> DataFrame:
    """Return each document's entities, with their document frequency as ``with_entity``.

    Entities that occur in exactly the same documents are disclosed by the same forms, so only one
    representative is kept. This avoids a join explosion when, for example, a log file contains
    thousands of addresses that would each be paired with all of its terms.
    """
    doc_entities = mentions.select("key", "copies", "entity").distinct()
    entity_counts = doc_entities.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), bit_xor(xxhash64("key")).alias("holders")
    )
    representatives = entity_counts.groupBy("holders", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return doc_entities.join(materialize(representatives.drop("holders")), "entity")


def _filter_by_disclosure(
    entities: DataFrame,
    doc_forms: DataFrame,
    corpus_forms: DataFrame,
    num_docs: int,
    threshold: float,
) -> DataFrame:
    """Return the (``key``, ``entity``, ``form``) rows whose disclosure meets the threshold.

    A form is a term or its stem. ``corpus_forms`` has one row per document and form. ``doc_forms``
    has the same rows, with their ``key``, for at least the documents that contain an entity. Only
    those forms are shuffled for counting; a Bloom filter prunes the rest of the vocabulary.

    A form co-occurs with an entity in at most ``with_entity`` documents. If the form is too common
    to meet the threshold even at that upper bound, the pair is pruned without affecting the result.
    """
    inverse_doc_freq = num_docs / col("with_entity")
    max_doc_freq = ceil(col("with_entity") * F.pow(inverse_doc_freq, 1 - threshold))
    global_max_doc_freq = entities.agg(F.max(max_doc_freq)).first()[0] or 0
    _, relevant_forms = bloom.split(
        corpus_forms, "form", bloom.build_filter(doc_forms, "form")
    )
    form_counts = relevant_forms.groupBy("form").agg(count("*").alias("with_form"))
    rare_forms = materialize(
        form_counts.filter(col("with_form") <= global_max_doc_freq)
    )
    _, candidates = bloom.split(
        doc_forms, "form", bloom.build_filter(rare_forms, "form")
    )
    pairs = materialize(
        candidates.join(rare_forms, "form")
        .join(entities, "key")
        .filter(col("with_form") <= max_doc_freq)
    )
    information_content = log(inverse_doc_freq)
    pmi = information_content + log(col("together") / col("with_form"))
    sensitive_pairs = materialize(
        pairs.groupBy("entity", "form", "with_entity", "with_form")
        .agg(F.sum("copies").alias("together"))
        .filter(try_divide(pmi, information_content) >= threshold)
        .select("entity", "form")
    )
    return materialize(
        pairs.join(sensitive_pairs, ["entity", "form"]).select("key", "entity", "form")
    )


def _extract_terms(text: Column | str) -> Column:
    return array_distinct(regexp_extract_all(ascii_lower(text), lit(_TERM_PATTERN), 0))
