from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from obsmart.llm import queries
from obsmart.llm.license_texts import TEMPLATES, LicenseTemplate
from obsmart.llm.licenses import scan_licenses
from obsmart.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset


def align_to_template(text: str, template: str) -> list:
    return align(text, template, (-1, -1), (len(text), len(template)))


def scan_texts(spark, texts: list) -> list:
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    return [rows_by_id[n] for n in range(len(texts))]


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    max_length = max(
        size
        for size in range(8)
        for subsequence in combinations(values, size)
        if list(subsequence) == sorted(subsequence)
    )
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert actual == sorted(actual) and len(actual) == max_length


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align_to_template(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(align_to_template(text, text)) == len(text)


def test_repeated_words_become_anchors_within_a_gap():
    assert align_to_template("xayUzaw", "paqUras") == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, 40)}\n{template.text}\n{generate_text(-n, 40)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, row in zip(TEMPLATES, scan_texts(spark, texts)):
        assert [(finding.license, finding.coverage) for finding in row.findings] == [
            (template.license, 1.0)
        ]
        assert row.text[
            row.findings[0].start : row.findings[0].end
        ] == template.text.strip("\n.")


def test_edits_reduce_coverage_until_no_license_matches(spark):
    words = TEMPLATES[0].text.split()
    commented_text = "\n * ".join(words).upper()
    edited_text = " ".join(
        "Example Ltd" if index % 12 == 5 else word for index, word in enumerate(words)
    )
    rows = scan_texts(
        spark,
        [commented_text, edited_text, " ".join(words[:70]), " ".join(sorted(words))],
    )
    assert [row.licenses for row in rows] == [["MIT"], ["MIT"], [], []]
    assert (
        rows[0].findings[0].coverage == 1 and 0.88 < rows[1].findings[0].coverage < 0.93
    )


def test_similar_wording_does_not_cause_false_positives(spark):
    texts = [
        "Released under the Garden License.",
        "mit der license",
        "Licensed under the Apache License, Version 1.1.",
    ]
    assert [row.licenses for row in scan_texts(spark, texts)] == [[], [], []]


def test_edge_case_rows(spark):
    notice = "Released under the MIT Licence."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (None, notice),
        (3, f"🙂 {notice} " * 3 + "All rights reserved"),
    ]
    rows += [(4, f"{generate_text(1, 200_000)} {notice}")]
    result_df = scan_licenses(
        with_extra_columns(make_documents_df(spark, rows), "findings", "row")
    )
    counts_df = result_df.selectExpr(
        "doc_id", "size(findings)", "size(licenses)", "row"
    )
    expected = [(1, 0, 0), (2, 0, 0), (None, 1, 1), (None, 1, 1), (3, 4, 2), (4, 1, 1)]
    assert to_multiset(counts_df) == Counter((*row, "row") for row in expected)


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="keys"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("Own", "absent", "some wording")],
        )


def test_detects_license_notices_in_sample_corpus(spark, sample_tables):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    data_dir = str(sample_tables / "sf0.01")
    results = collect_by_id(queries.license_scan(spark, data_dir))
    for row in queries.read_documents(spark, data_dir).collect():
        assert {name for name, phrase in phrases.items() if phrase in row.text} <= set(
            results[row.doc_id].licenses
        )
        assert (
            not results[row.doc_id].licenses
            or "icense" in row.text
            or "reserved" in row.text
        )
