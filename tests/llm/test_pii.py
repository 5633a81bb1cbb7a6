"""Test PII seed matches against reference regexes, and pattern bootstrapping on injected contexts. All PII is synthetic."""

import hashlib
import re
from random import Random

from joulebook.llm.pii import find_personal_data, extract_mentions, run_personal_data
from tests.llm.support import read_corpus_texts, documents, create_edge_case_documents
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text):
    return [
        (kind, *m.span())
        for kind in REFERENCE_PATTERNS
        for m in re.finditer(REFERENCE_PATTERNS[kind], text or "")
        if is_valid(kind, m[0])
    ]


def test_seeds_match_reference_regexes_without_python_udfs(spark):
    rng = Random(11)
    fragments = [
        *"a.@+- (😀é\n_",
        "1",
        "256",
        "007",
        "1.2.3",
        "x@y.z",
        "4111 1111-1111 1111",
        "+1 (555) 010-0",
        "9" * 11,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(3000)
    ] + ["a@b.c_d@e.f", None]
    seeds_df = extract_mentions(documents(spark, enumerate(texts))).where(
        "kind != 'identifier'"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in find_pii_spans(text)
    ]
    assert_rows_equal(
        collect_tuples(seeds_df, "doc_id", "kind", "start", "end"), expected
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(seeds_df))


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [
        f"{fragment * 200_000} then x@example.org"
        for fragment in ("77", "ab", "1 ", "a.")
    ] + ["x@y" + ".z" * 200_000]
    seeds_df = extract_mentions(documents(spark, enumerate(texts))).where(
        "kind != 'identifier'"
    )
    assert_rows_equal(
        collect_tuples(seeds_df, "doc_id", "start", "end"),
        [*((n, 400_006, 400_019) for n in range(4)), (4, 0, 400_003)],
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, as_if_large
):
    handles = [f"owl_{n:02d}" for n in range(14)]
    texts = [f"Write to u{n}@example.org please" for n in range(60)] + [
        f"write to {name} please" for name in handles
    ]
    texts += [f"My handle is {name}." for name in [*handles, "heron_77"]] + [
        "greetings from HERON_77"
    ]
    texts += [f"part number X{n}9999" for n in range(40)]
    # Duplicate texts count as a single instance, regardless of the number of copies.
    texts += ["sent by a@example.org"] * 150 + ["sent by model_4x2"]
    spans = (
        find_personal_data(documents(spark, enumerate(texts)))
        .where("kind = 'identifier'")
        .collect()
    )
    span_by_value = {texts[span.doc_id][span.start : span.end]: span for span in spans}
    assert (
        set(span_by_value) == {*handles, "heron_77", "HERON_77"}
        and len(spans) == 2 * len(handles) + 2
    )
    assert (
        span_by_value["heron_77"].evidence in ("is _", "handle is _")
        and span_by_value["heron_77"].resembles == "email"
    )
    assert (
        0.6
        <= span_by_value["heron_77"].confidence
        < span_by_value["owl_00"].confidence
        < 1
    )


def test_accepts_pattern_that_covers_all_instances(spark):
    texts = [f"reach me at u{n}@example.org" for n in range(20)] + [
        "reach me at @night_owl"
    ]
    identifiers_df = find_personal_data(
        documents(spark, enumerate(texts)), iterations=1
    ).where("kind = 'identifier'")
    assert_rows_equal(
        collect_tuples(identifiers_df, "doc_id", "start", "end", "confidence"),
        [(20, 12, 22, 20 / 23)],
    )


def test_format_patterns_detect_adjacent_numbers_and_reject_invalid_checksums(spark):
    rng = Random(13)
    numbers = (str(rng.randrange(4 * 10**15, 5 * 10**15)) for _ in range(300))
    cards = [number for number in numbers if is_valid("card", number)]
    phones = [f"+1 (555) 010-{n:04d}" for n in range(30)]
    texts = [
        f"{phones.pop()} {cards.pop()}",
        f"{cards.pop()} 10.0.0.1",
        "4111111111111112",
        *cards,
        *phones,
    ]
    identifiers_df = find_personal_data(documents(spark, enumerate(texts))).where(
        "kind = 'identifier'"
    )
    expected = [(0, 0, 17, "phone"), (0, 18, 34, "card"), (1, 0, 16, "card")]
    assert_rows_equal(
        collect_tuples(identifiers_df, "doc_id", "start", "end", "resembles"), expected
    )


def test_generic_context_yields_no_identifiers(spark):
    values = [f"u{n}@example.org" if n % 5 else f"model_{n}" for n in range(200)]
    texts = [f"{['the', 'and', 'of'][n % 3]} {value}" for n, value in enumerate(values)]
    assert (
        find_personal_data(documents(spark, enumerate(texts)))
        .where("kind = 'identifier'")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    docs = docs.replace(
        {"a row that came twice": "😀 a@b.example", "no id at all": "10.0.0.1"},
        subset=["text"],
    )
    assert_rows_equal(
        collect_tuples(find_personal_data(docs), "doc_id", "kind", "start", "end"),
        [(5, "email", 2, 13)],
    )
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_regexes(spark, sample_dir):
    results_by_doc = {
        row[0]: row[1:] for row in collect_tuples(run_personal_data(spark, sample_dir))
    }
    for doc_id, text in read_corpus_texts(sample_dir):
        *counts, digest, spans = results_by_doc.pop(doc_id)
        labels = [f"{kind}:{start}:{end}" for kind, start, end in find_pii_spans(text)]
        assert counts == [
            sum(label.startswith(kind) for label in labels)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(
            ",".join(labels).encode()
        ).hexdigest() and spans.startswith(",".join(labels))
    assert not results_by_doc
