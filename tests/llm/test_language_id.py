import math
import zlib
from collections import Counter

import numpy as np
import pytest

from obsmart.llm import kneser_ney, queries
from obsmart.llm.language_id import drop_rejected, identify_languages, train_identifier
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset

LANGUAGES = list(SYLLABLES)


def make_labelled_rows(doc_ids, words: int = 60) -> list[tuple]:
    return [
        (n, generate_text(n, words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (900, None, "north"),
        (901, "12 34", "digits"),
        (902, generate_text(1, 50), None),
    ]
    return train_identifier(
        make_documents_df(spark, [*make_labelled_rows(range(300)), *invalid_rows])
    )


def fit_model(text: str):
    return kneser_ney.estimate_model(
        *np.unique(kneser_ney.extract_char_ngrams([text])[0], return_counts=True)
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    return (
        (max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob)
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def test_cross_entropy_matches_reference_implementation():
    def extract_ngrams(text):
        return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]

    train_text = generate_text(1, 80)
    test_text = generate_text(2, 10) + " zzz"
    bits = [
        -math.log2(reference_probability(Counter(extract_ngrams(train_text)), ngram))
        for ngram in extract_ngrams(test_text)
    ]
    entropies, symbol_counts = kneser_ney.cross_entropies(
        [fit_model(train_text)], ["", f"... {test_text.upper()}!"]
    )
    assert symbol_counts.tolist() == [0, len(bits)]
    assert entropies[1, 0] == pytest.approx(sum(bits) / len(bits), rel=1e-5)


@pytest.mark.parametrize("context", ["the", " sk", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    encoded_context = int.from_bytes(context.encode("utf-16-le"), "little")
    ngrams = np.arange(1 << 16, dtype=np.uint64) << 48 | np.uint64(encoded_context)
    assert kneser_ney.probabilities(
        [fit_model(generate_text(1, 200))], ngrams
    ).sum() == pytest.approx(1, rel=1e-5)


def test_unseen_texts_are_classified_correctly_and_not_rejected(spark, identifier):
    unseen_df = make_documents_df(
        spark,
        make_labelled_rows(range(1000, 1090), words=6)
        + make_labelled_rows(range(2000, 2090), words=400),
    )
    predictions = identify_languages(unseen_df, identifier).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_unknown_languages_are_rejected(spark, identifier):
    rows = [
        (1, "jumpy wizards box five quick frogs " * 9),
        (2, "αυτό είναι άλλη γλώσσα " * 9),
        (3, generate_text(3, 50)),
    ]
    assert to_multiset(
        drop_rejected(make_documents_df(spark, rows), identifier), "doc_id"
    ) == Counter([(3,)])


def test_edge_case_rows(spark, identifier):
    mostly_south = f"{generate_text(1, 2000)} {generate_text(2, 200_000, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ́"),
        (4, mostly_south),
        (None, generate_text(5, 9)),
        (None, generate_text(5, 9)),
    ]
    result_df = identify_languages(
        with_extra_columns(
            make_documents_df(spark, rows), "score", "prediction", "row"
        ),
        identifier,
    )
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "south"),
        (None, "north"),
        (None, "north"),
    ]
    assert to_multiset(result_df, "doc_id", "lang_pred", "prediction") == Counter(
        (*row, "prediction") for row in expected
    )
    assert set(
        to_multiset(result_df.filter("lang_pred = 'und'"), "score", "rejected")
    ) == {(0.0, True)}


def test_trains_on_one_text_per_language_and_breaks_ties_alphabetically(spark):
    same_text_df = make_documents_df(
        spark, [(1, generate_text(1, 30), "b"), (2, generate_text(1, 30), "a")]
    )
    assert set(
        to_multiset(
            identify_languages(same_text_df, train_identifier(same_text_df)),
            "lang_pred",
            "score",
        )
    ) == {("a", 0.5)}


def test_models_respect_max_grams(spark):
    pruned_identifier = train_identifier(
        make_documents_df(spark, make_labelled_rows(range(90))), max_grams=900
    )
    assert (
        0
        < sum(
            len(model[-1].discounted.hashes)
            for model in pruned_identifier.models.values()
        )
        <= 900
    )
    assert (
        identify_languages(
            make_documents_df(spark, make_labelled_rows(range(100, 130))),
            pruned_identifier,
        )
        .filter("lang != lang_pred")
        .isEmpty()
    )


@pytest.mark.parametrize("share", [2000, 300])
def test_pruning_preserves_counts_and_drops_only_excess_ngrams(spark, share):
    rows = make_labelled_rows(range(90))
    models = train_identifier(
        make_documents_df(spark, rows), max_grams=3 * share
    ).models
    for language in LANGUAGES:
        all_ngrams = kneser_ney.extract_char_ngrams(
            [text for _, text, label in rows if label == language]
        )[0]
        ngrams, counts = np.unique(all_ngrams, return_counts=True)
        assert 300 < len(ngrams) < 2000 < len(all_ngrams)
        keep_mask = counts >= min(
            count for count in counts if (counts >= count).sum() <= share
        )
        expected = kneser_ney.estimate_model(ngrams[keep_mask], counts[keep_mask])
        assert len(models[language][-1].discounted.hashes) == keep_mask.sum()
        np.testing.assert_allclose(
            *kneser_ney.probabilities([models[language], expected], ngrams), rtol=1e-6
        )


def test_language_fills_its_quota_when_all_ngram_counts_tie(spark):
    models = train_identifier(
        make_documents_df(spark, [(1, "abcdefghijklmnop", "north")]), max_grams=5
    ).models
    assert len(models["north"][-1].discounted.hashes) == 5


def test_empty_table(spark):
    empty_identifier = train_identifier(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, []), empty_identifier).collect()
        == []
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, "words"), (2, None)]), empty_identifier
    )
    assert to_multiset(result_df, "doc_id", "lang_pred", "rejected") == Counter(
        [(1, "und", False), (2, "und", True)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    data_dir = str(sample_tables / "sf0.01")
    labels = collect_by_id(
        queries.read_documents(spark, data_dir).select("doc_id", "lang")
    )
    predictions = collect_by_id(queries.language_id(spark, data_dir))
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(held_out_ids) == sorted(
        doc_id for doc_id, row in predictions.items() if row.held_out
    )
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id].lang for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert sum(row.rejected for row in predictions.values()) <= 0.005 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 20),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "open",
        )
        for n in range(20)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(to_multiset(queries.language_id(spark, str(tmp_path)), "lang_pred")) == {
        ("open",)
    }
