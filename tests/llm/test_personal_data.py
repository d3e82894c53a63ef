"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, size

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    find_personal_data,
    redact_spans,
)
from caredesk.llm.queries import personal_data_spans
from tests.llm.support import assert_native_plan, make_docs_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected_seed_spans(text: str | None) -> list[tuple[int, str, int]]:
    spans = [
        (match.start(), kind, match.end())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_learned_values(spans_df) -> set[str]:
    return {
        r.text[s.start : s.end]
        for r in spans_df.collect()
        for s in r.spans
        if s.kind == LEARNED_KIND
    }


def test_seed_spans_match_reference_patterns_on_fuzzed_and_edge_case_rows(
    spark, no_broadcasts
):
    rng = random.Random(7)
    fragments = [*"@.-_+ (😀é\n", "a", "b.c", "a@b.c", "1", "007", "256", "1.2.3.4"]
    fragments += ["+1 (555) 010-9999"]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "378282246310005",
        "+4111111111111",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for doc_id in range(600)
    ]
    rows += [
        (None, "a@b.c"),
        (-1, None),
        (-2, ""),
        (-3, "a@b.c_d@e.f"),
        *[(-4, "1.2.3.4")] * 2,
    ]
    rows += [(-4, "same id, x@y.z")]
    spans_df = find_personal_data(make_docs_df(spark, rows))
    assert_native_plan(spans_df)
    result = spans_df.collect()
    assert sorted((row[:2] for row in result), key=repr) == sorted(rows, key=repr)
    for row in result:
        seed_spans = expected_seed_spans(row.text)
        assert [
            tuple(span) for span in row.spans if span.kind != LEARNED_KIND
        ] == seed_spans
        for span in (span for span in row.spans if span.kind == LEARNED_KIND):
            assert all(
                end <= span.start or span.end <= start for start, _, end in seed_spans
            )


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    rows = [(1, "7" * 200_000), (2, "a" * 200_000 + " 1"), (3, "a@" + "b." * 100_000)]
    rows += [(4, "1 " * 100_000), (5, "a@b.c " * 20_000)]
    spans_df = find_personal_data(make_docs_df(spark, rows), BootstrapConfig(rounds=1))
    span_counts_df = spans_df.select("doc_id", size("spans"))
    assert dict(span_counts_df.collect()) == {1: 0, 2: 0, 3: 1, 4: 0, 5: 20_000}


def test_bootstrapping_learns_new_identifiers_each_round(spark):
    texts = [f"Our login: user{n}@example.org today" for n in range(60)]
    texts += [
        f"Our login: KX-{n}00Z today. Badge KX-{n}00Z was seen." for n in range(14)
    ]
    texts += ["Badge 77/AB/991 was seen.", "Somewhere else: 77/AB/991"]
    texts += [f"Printed in 19{n}0-01-01" for n in range(9)] + [
        "Printed in 10.0.0.1"
    ] * 50
    docs = make_docs_df(spark, enumerate(texts))
    logins = {f"KX-{n}00Z" for n in range(14)}
    assert (
        collect_learned_values(find_personal_data(docs, BootstrapConfig(rounds=1)))
        == logins
    )
    assert collect_learned_values(find_personal_data(docs)) == logins | {"77/AB/991"}


def test_redaction_replaces_overlapping_spans_once(spark):
    rows = [
        (1, "é a@b.c, 1.2.3.4@mail.example or +1 555 010 9999"),
        (2, "clean"),
        (3, None),
    ]
    spans_df = find_personal_data(make_docs_df(spark, rows), BootstrapConfig(rounds=0))
    redacted_df = spans_df.select("doc_id", redact_spans(col("text"), col("spans")))
    assert dict(redacted_df.collect()) == {
        1: "é [email], [email] or [phone]",
        2: "clean",
        3: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_docs_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_patterns(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    result = personal_data_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        seed_spans = expected_seed_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, kind, end in seed_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in seed_spans) for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
