from collections import Counter
from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from obsmart.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset

FOOTER = generate_text("footer", 9)
CLEAN_DOC_IDS = range(100)


@pytest.fixture(scope="module")
def outputs(spark) -> dict:
    """Return the input and each stage's output for a corpus that exercises every stage."""
    texts = {n: generate_text(n, 80) for n in CLEAN_DOC_IDS} | {
        100 + n: f"{generate_text(100 + n, 50)}\n{FOOTER}" for n in range(6)
    }
    texts |= {
        106: FOOTER,
        200: texts[1],
        201: replace_random_words(texts[2], 1, 0),
        202: generate_text(202, 50_000),
    }
    texts |= {
        300: None,
        301: "",
        302: "123 456",
        303: "αυτό είναι άλλη γλώσσα " * 9,
        None: generate_text("no id", 40),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (5, 303) else "north",
            [None, "books", "web"][(doc_id or 0) % 3],
            text and len(text),
        )
        for doc_id, text in texts.items()
    ]
    rows = [(*row[:4], row[4] or None) for row in [*rows, rows[7]]]
    stage_outputs = {
        "input": with_extra_columns(
            make_documents_df(spark, rows),
            "row",
            "original",
            "size",
            "dropped_lines",
            "rejected",
        )
    }
    docs_df = stage_outputs["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(
            stage(spark, docs_df, "unused"), name
        )
    return stage_outputs


def test_all_stages_except_last_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert set(to_multiset(outputs[name], "original", "size", "dropped_lines")) == {
            ("original", "size", "dropped_lines")
        }


def test_language_id_rejects_only_unrecognized_texts(outputs):
    assert collect_by_id(outputs["input"]).keys() - collect_by_id(
        outputs["language_id"]
    ).keys() == {300, 301, 302, 303}


def test_line_dedup_keeps_one_copy_of_boilerplate(outputs):
    before = collect_by_id(outputs["language_id"])
    after = collect_by_id(outputs["line_dedup"])
    assert before.keys() - after.keys() == {106}
    changed = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in after.items()
        if row != before[doc_id]
    }
    assert changed == {
        doc_id: (generate_text(doc_id, 50), len(generate_text(doc_id, 50)))
        for doc_id in range(101, 106)
    }


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    assert collect_by_id(outputs["line_dedup"]).keys() - collect_by_id(
        outputs["near_dedup"]
    ).keys() == {200, 201}
    assert to_multiset(outputs["line_dedup"], "doc_id")[(7,)] == 2 and set(
        to_multiset(outputs["near_dedup"], "doc_id").values()
    ) == {1}


def test_mixing_upsamples_rows_and_bpe_encodes_every_copy(outputs, word_tokenizer):
    before = to_multiset(outputs["near_dedup"], "doc_id", "text")
    mixed = to_multiset(outputs["mix_sources"], "doc_id", "text")
    assert mixed.total() > before.total() and all(
        count <= 2 * before[row] for row, count in mixed.items()
    )

    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed.elements()
    ]
    expected = Counter(
        (doc_id, len(token_ids), tuple(token_ids), tokenizer.decode(token_ids, False))
        for doc_id, token_ids in encoded
    )
    assert (
        Counter(
            (doc_id, count, tuple(token_ids), text)
            for doc_id, count, token_ids, text in outputs["bpe"].collect()
        )
        == expected
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_documents_df(spark, [(n, "some text") for n in range(9)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    applied_conditions = []

    def run_pipeline(last_condition: str):
        def filter_stage(condition, spark, docs_df, sf_dir):
            applied_conditions.append(condition)
            return docs_df.filter(condition)

        stages = [
            ("first", partial(filter_stage, "doc_id > 2")),
            ("last", partial(filter_stage, last_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))

    failing_condition = "if(doc_id = 8, raise_error('broke off'), true)"
    with pytest.raises(Exception, match="broke off"):
        run_pipeline(failing_condition)
    assert collect_by_id(run_pipeline("doc_id < 5")).keys() == {3, 4}
    assert applied_conditions == ["doc_id > 2", failing_condition, "doc_id < 5"]


def test_empty_table(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
