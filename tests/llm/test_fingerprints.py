import pytest
from pyspark.sql.functions import array_repeat, col, lit

from caredesk.llm.fingerprints import (
    LANES,
    as_hex,
    remove_from_fingerprint,
    fingerprint,
    add_to_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    assert_native_plan,
    make_docs_df,
    edge_case_rows,
    get_executed_plan,
)


def fingerprint_literal(text: str):
    return fingerprint(lit(text))


def make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\n\n \na\n",
        "a\nb\nb",
        "a b",
        "a",
        "a\n" * 65_537,
        "A",
        "a\n" * 2,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    fingerprints_df = make_docs_df(spark, rows).select(
        "text", as_hex(fingerprint(col("text")))
    )
    assert_native_plan(fingerprints_df)
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    result = fingerprints_df.collect()
    multisets = [
        tuple(
            sorted(line for line in (text or "").split("\n") if line.encode().strip())
        )
        for text, _ in result
    ]
    digests = [row[1] for row in result]
    assert len(result) == len(rows) and {len(digest) for digest in digests} == {
        8 * LANES
    }
    assert len(set(zip(multisets, digests))) == len(set(multisets)) == len(set(digests))
    assert dict(result)[None] == "0" * 8 * LANES


def test_incremental_updates_match_full_recompute(spark):
    updated = remove_from_fingerprint(
        add_to_fingerprint(fingerprint_literal("a\nb\nb"), lit("c\nd")), lit("b\na")
    )
    max_fingerprint = array_repeat(lit(2**31 - 1), LANES)
    round_trip = remove_from_fingerprint(
        add_to_fingerprint(max_fingerprint, lit("a")), lit("a")
    )
    checks_df = spark.range(1).select(
        updated == fingerprint_literal("d\nb\nc"), round_trip == max_fingerprint
    )
    assert checks_df.first() == (True, True)


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    shifts = [0, 10, 25, 50, 100]
    similarity_cols = [
        fingerprint_similarity(
            fingerprint_literal(make_paragraphs(range(100))),
            fingerprint_literal(make_paragraphs(range(n, n + 100))),
        )
        for n in shifts
    ]
    blank_cols = [
        fingerprint_similarity(fingerprint_literal(""), fingerprint_literal("")),
        fingerprint_similarity(fingerprint_literal(""), fingerprint_literal("a")),
    ]
    *similarities, both_blank, one_blank = (
        spark.range(1).select(*similarity_cols, *blank_cols).first()
    )
    assert similarities == pytest.approx([1 - n / 100 for n in shifts], abs=0.25)
    assert (similarities[0], both_blank, one_blank) == (1.0, 1.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    assert make_docs_df(spark, []).select(fingerprint(col("text"))).collect() == []
