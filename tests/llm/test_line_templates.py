import random
from collections import Counter

import pyarrow as pa
import pytest

from obsmart.llm.line_templates import (
    TemplateSettings,
    _parse_part,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset

SHARED_PASSAGE = generate_text("shared", 60)


def make_byline(n: int) -> str:
    return (
        f"Posted by {generate_text(n, 1)}x{'y' * (n % 7)} in the garden forum at {n}:15"
    )


def make_pages(count: int) -> list[tuple]:
    def make_lines(n):
        return [
            make_byline(n),
            generate_text(n, 30),
            "",
            f"{n}  of 90 pages\r",
            generate_text(-n - 1, 12),
            SHARED_PASSAGE,
        ]

    return [(n, "\n".join(make_lines(n))) for n in range(count)]


def test_drops_templated_lines_and_keeps_prose(spark):
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, [*make_pages(12), (50, generate_text(50, 40))])
    )
    expected = [
        (n, f"{generate_text(n, 30)}\n\n{generate_text(-n - 1, 12)}", [0, 3, 5])
        for n in range(12)
    ] + [(50, generate_text(50, 40), [])]
    assert (
        sorted(
            map(tuple, cleaned_df.select("doc_id", "text", "dropped_lines").collect())
        )
        == expected
    )


def test_templates_are_reported_with_wildcards(spark):
    templates = [
        "Posted by <*> in the garden forum at <*>",
        "<*> of <*> pages",
        SHARED_PASSAGE,
    ]
    assert to_multiset(
        find_recurring_templates(make_documents_df(spark, make_pages(12)))
    ) == Counter((text, 12, 0) for text in templates)


def test_only_distinct_texts_count_towards_recurrence(spark):
    rows = [(n, "a text that is copied\nwith all of its lines") for n in range(9)]
    rows += [(10, "a refrain of one song\n" * 9)]
    rows += [(20 + n, f"seen four times only\n{generate_text(n, 9)}") for n in range(4)]
    rows += [
        (
            30 + n,
            f"{generate_text(30 + n, 9)}\nseen just often enough\n{n} {n + 1}.5 {n}%",
        )
        for n in range(5)
    ]
    dropped_lines = {
        doc_id: row.dropped_lines
        for doc_id, row in collect_by_id(
            drop_recurring_lines(make_documents_df(spark, rows))
        ).items()
    }
    assert dropped_lines == {doc_id: [1] if doc_id >= 30 else [] for doc_id, _ in rows}


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_line_shared_by_two_or_more_texts_is_kept_only_in_the_first(
    spark, keep_first
):
    doc_ids_by_line = {
        generate_text("twice", 51): [1, 2],
        SHARED_PASSAGE: [3, 4, 5, None],
        generate_text("short", 50): [6, 7],
    }
    texts = {
        doc_id: f"{generate_text(str(doc_id), 9)}\n{line}"
        for line, doc_ids in doc_ids_by_line.items()
        for doc_id in doc_ids
    }
    texts |= {8: texts[1], 9: texts[2], 10: f"{generate_text('refrain', 60)}\n" * 2}
    cleaned_by_id = collect_by_id(
        drop_recurring_lines(
            make_documents_df(spark, texts.items()), keep_first=keep_first
        )
    )
    dropped_lines = {doc_id: row.dropped_lines for doc_id, row in cleaned_by_id.items()}
    assert dropped_lines == {
        doc_id: [1] if doc_id in (2, 4, 5, None, 9) else [] for doc_id in texts
    }


def test_oversized_leaf_finds_frequent_and_rare_templates(spark, no_broadcasts):
    frequent_lines = [make_byline(n) for n in range(150)]
    rare_lines = [
        f"Posted by courier from the old harbour to {town}"
        for town in ("Ald", "Bry", "Cor", "Dun", "Esk")
    ]
    unrelated_lines = [f"Posted by {generate_text(n, 7, 'south')}" for n in range(200)]
    documents_df = make_documents_df(
        spark, enumerate([*frequent_lines, *rare_lines, *unrelated_lines])
    )
    cleaned_df = drop_recurring_lines(documents_df, TemplateSettings(part_shapes=20))
    assert to_multiset(cleaned_df, "text") == Counter(
        [("",)] * 155 + [(line,) for line in unrelated_lines]
    )


def test_oversized_leaf_finds_rare_template_with_scattered_wildcards(spark):
    # The names and places are synthetic test data.
    fields = zip(
        "Ann Bo Cy Di Ed".split(),
        "old new east west far".split(),
        "Ald Bry Cor Dun Esk".split(),
    )
    rare_lines = [
        f"Posted by {name} from the {place} harbour to {town}"
        for name, place, town in fields
    ]
    documents_df = make_documents_df(
        spark,
        enumerate(
            [
                *rare_lines,
                *(f"Posted by {generate_text(n, 7, 'south')}" for n in range(600)),
            ]
        ),
    )
    for settings in (TemplateSettings(), TemplateSettings(part_shapes=20)):
        cleaned_by_id = collect_by_id(drop_recurring_lines(documents_df, settings))
        dropped_lines = {
            doc_id: row.dropped_lines
            for doc_id, row in cleaned_by_id.items()
            if row.dropped_lines
        }
        assert dropped_lines == {doc_id: [0] for doc_id in range(5)}


@pytest.mark.parametrize("part_shapes", [8, 100])
def test_splitting_oversized_leaf_does_not_change_templates(
    spark, no_broadcasts, part_shapes
):
    rng = random.Random(0)
    words = [*"abcdefghijklmnopqrsñщ", "1", "2", "3"]
    texts = [
        f"Posted by {' '.join(rng.choices(words, k=length))}"
        for length in (4, 5, 8)
        for _ in range(300)
    ]
    texts += [
        f"Posted by {replace_random_words(generate_text(n % 3, 80), 15, n)}"
        for n in range(120)
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    unsplit_templates = to_multiset(
        find_recurring_templates(documents_df, TemplateSettings(min_documents=2))
    )
    assert len(unsplit_templates) > 50
    assert (
        to_multiset(
            find_recurring_templates(
                documents_df, TemplateSettings(min_documents=2, part_shapes=part_shapes)
            )
        )
        == unsplit_templates
    )


def test_leaves_with_colliding_hashes_are_parsed_separately():
    short_shapes = ["Sent from my desk", "Sent from my car"]
    long_shapes = ["Read the news at noon", "Read the news at night"]
    batch = pa.record_batch({"leaf": [1, 1, 2, 2], "shape": short_shapes + long_shapes})
    expected = [(1, shape, "Sent from my <*>") for shape in short_shapes]
    expected += [(2, shape, "Read the news at <*>") for shape in long_shapes]
    assert Counter(_parse_part(TemplateSettings(), batch)) == Counter(expected)


def test_edge_case_rows_with_keep_first(spark):
    long_text = generate_text(7, 150_000)
    rows = [(n, f"{generate_text(n, 5)}\nAll pages end so") for n in range(10, 15)]
    rows += [
        rows[0],
        rows[1],
        (None, "All pages end so"),
        (11, "same id, other text\nsecond line"),
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (20, f"All pages end so\n{long_text}\nAll pages end so"),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows),
        "document",
        "lines",
        "row",
        "dropped_lines",
        "a.b",
    )
    cleaned_df = drop_recurring_lines(input_df, keep_first=True)

    assert cleaned_df.columns == input_df.columns
    rows_without_footer = [(n, generate_text(n, 5)) for n in (11, 11, 12, 13, 14)]
    expected = [
        rows[0],
        rows[0],
        *rows_without_footer,
        (None, ""),
        *rows[8:12],
        (20, long_text),
    ]
    assert to_multiset(cleaned_df, "doc_id", "text", "row") == Counter(
        (*row, "row") for row in expected
    )


def test_empty_table(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []
