import random
import textwrap

import numpy as np
import pytest

from caredesk.llm.corpus import read_corpus_table
from caredesk.llm.license_templates import TEMPLATES, LicenseTemplate
from caredesk.llm.licenses import find_best_passage, scan_licenses
from caredesk.llm.queries import document_licenses
from tests.llm.support import make_docs_df, mutate_words, edge_case_rows, random_words


def brute_force_max_dice(ngrams: list, template: set, min_dice: float) -> float:
    max_length = int(len(template) * (2 - min_dice) / min_dice + 1e-9)
    passages = (
        set(ngrams[i : i + n + 1])
        for i in range(len(ngrams))
        for n in range(max_length)
    )
    return max(
        (2 * len(p & template) / (len(p) + len(template)) for p in passages), default=0
    )


def get_matched_licenses(spark, texts) -> list[list[str]]:
    result = (
        scan_licenses(make_docs_df(spark, enumerate(texts))).sort("doc_id").collect()
    )
    return [[match.license for match in row.matches] for row in result]


def test_best_passage_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        ngrams = rng.integers(0, 12, rng.integers(0, 40))
        template = np.arange(rng.integers(1, 9))
        expected = brute_force_max_dice(ngrams.tolist(), set(template.tolist()), 0.7)
        assert find_best_passage(ngrams, template, 0.7)[0] == pytest.approx(expected)


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(12)
    license_words = random_words(rng, 31)
    texts = [
        random_words(rng, rng.randrange(9))
        + mutate_words(rng, license_words, rng.randrange(5))[rng.randrange(14) :]
        for _ in range(300)
    ]
    docs = make_docs_df(spark, enumerate(map(" ".join, texts)))
    result = scan_licenses(
        docs, [LicenseTemplate("made-up", "permissive", " ".join(license_words))]
    ).collect()
    template = set(zip(license_words, license_words[1:]))
    for row in result:
        dice = brute_force_max_dice(
            list(zip(texts[row.doc_id], texts[row.doc_id][1:])), template, 0.8
        )
        assert [match.dice for match in row.matches] == pytest.approx(
            [dice] * (dice >= 0.8)
        )
    assert 50 < sum(bool(row.matches) for row in result) < 250


def test_identifies_each_template_inside_wrapped_comment(spark):
    texts = [
        "Some code.\n"
        + textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        + "\nMore."
        for template in TEMPLATES
    ]
    assert get_matched_licenses(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_multiple_licenses_and_ignores_similar_prose(spark):
    texts = [
        "All rights reserved. Parts are released under the MIT license. All rights reserved."
    ]
    texts += [
        "Drivers are licensed under the state's rules, and all rights are reserved for them."
    ]
    assert get_matched_licenses(spark, texts) == [
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        [],
    ]


def test_preserves_edge_case_rows_and_scans_long_texts_fully(spark):
    rows = edge_case_rows() + [(5, "filler " * 200_000 + "Licensed under CC BY-SA 4.0")]
    result = scan_licenses(make_docs_df(spark, rows)).collect()
    assert [row.doc_id for row in result] == [row[0] for row in rows]
    assert [tuple(match) for row in result for match in row.matches] == [
        ("CC-BY-SA-4.0", "copyleft", 1.0, 200_000, 200_007)
    ]
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_detects_license_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    expected = {
        d.doc_id: ",".join(notices[n] for n in notices if n in d.text) for d in docs
    }
    assert any(expected.values())
    assert (
        dict(document_licenses(spark, sample_dir)["doc_id", "licenses"].collect())
        == expected
    )


def test_detects_known_spdx_tags_and_ignores_unknown_tags(spark):
    tags = {
        "MIT": ["MIT"],
        "GPL-2.0-or-later": ["GPL-2.0"],
        "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
    }
    tags |= {"Apache-1.1": [], "Beerware": []}
    texts = [f"// SPDX-License-Identifier: {tag}\nint main() {{}}" for tag in tags]
    assert get_matched_licenses(spark, texts) == list(tags.values())
