"""Language identification with one Kneser-Ney character model per language.

Spark counts the n-grams of all labelled texts. Each text is assigned the language whose model gives the
lowest cross-entropy, and is rejected if that exceeds a threshold calibrated on held-out text of that language.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    median,
    percentile,
    pmod,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from obsmart.llm import columns
from obsmart.llm.kneser_ney import (
    Model,
    cross_entropies,
    estimate_model,
    extract_char_ngrams,
)
from obsmart.llm.tasks import (
    Batches,
    BatchResults,
    map_batches,
    prepare_session,
    release_memory,
    split_by_text_bytes,
)
from obsmart.operators.relational import join_dimension
from obsmart.sources.scratch import materialize

UNDETERMINED = "und"
# Number of folds. One fold is held out to calibrate the rejection thresholds.
_CALIBRATION_FOLDS = 8
# Cross-entropy over n symbols gets a tolerance of this many bits / sqrt(n), since short texts are noisier.
_LENGTH_SLACK = 10.0
# Minimum margin in bits between a threshold and the language's median, even for a low-variance sample.
_MIN_MARGIN = 1.0
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("cross_entropy", pa.float64()),
    ]
    + [("symbols", pa.int64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, sorted by language name, and their rejection thresholds in bits per symbol."""

    models: dict[str, Model]
    limits: dict[str, float]


def train_identifier(
    labelled: DataFrame, false_rejection_rate: float = 0.001, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Train an identifier on the `text` and `lang` columns. Rows with no language or no letters are ignored.

    The thresholds reject at most about `false_rejection_rate` of unseen texts in a known language.
    A language with too few texts to calibrate rejects nothing. The models hold at most `max_grams`
    n-grams in total, which bounds the data collected and broadcast; rarer n-grams are handled by smoothing.
    """
    texts = labelled.filter("lang is not null").select(
        col("lang").cast("string"), columns.text()
    )
    # Assign folds by content hash so that duplicates cannot leak between the training and calibration sets.
    texts = texts.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = _collect_frequent_ngrams(texts, max_grams)

    calibration_identifier = LanguageIdentifier(_fit_models(counts, "fitting"), {})
    scored = identify_languages(texts.filter("calibrates"), calibration_identifier)
    # Exclude texts predicted as another language, since they are probably mislabelled.
    entropy = when(col("lang_pred") == col("lang"), col("cross_entropy"))
    adjusted_entropy = entropy - try_divide(lit(_LENGTH_SLACK), sqrt("symbols"))
    # Exact percentiles are independent of row order; rounding bounds their aggregation state.
    upper_percentile = percentile(
        F.round(adjusted_entropy, 2), 1 - false_rejection_rate
    )
    threshold = greatest(upper_percentile, median(F.round(entropy, 2)) + _MIN_MARGIN)
    thresholds = scored.groupBy("lang").agg(threshold.alias("limit"))
    return LanguageIdentifier(
        _fit_models(counts, "all"), dict(thresholds.dropna().collect())
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add language prediction columns to every row, based only on its full `text`.

    `lang_pred` is the language with the lowest `cross_entropy` over the text's `symbols`, with ties broken
    by language name. `score` is the confidence, from 0 to 1, relative to the other languages. `rejected`
    is true if the text is a poor fit even for the predicted language.

    A text that is null or has no letters is labelled `und`, scores 0 and is rejected. An identifier with
    no models labels all other texts `und` too, but does not reject them. Duplicate rows get the
    same result. Other columns pass through unless their names collide with an output column, and an
    empty input gives an empty result.
    """
    predictions = documents.select(
        columns.row_struct(),
        _prediction_column(documents.sparkSession, identifier).alias("prediction"),
    )
    return columns.unpack(
        predictions,
        **{field.name: col("prediction")[field.name] for field in _PREDICTION_TYPE},
    )


def drop_rejected(documents: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, leaving the others unchanged."""
    return documents.filter(
        ~_prediction_column(documents.sparkSession, identifier)["rejected"]
    )


def _collect_frequent_ngrams(texts: DataFrame, max_grams: int) -> pa.Table:
    """Collect each language's n-grams with their counts over `all` texts and over the `fitting` (training) split.

    `max_grams` is divided equally among the languages. A language over its budget is pruned at the lowest
    count threshold that fits. If even its most frequent n-grams exceed the budget, ties are broken by hash.
    """
    partial_counts = map_batches(
        texts, _count_ngrams, "lang string, calibrates boolean, gram long, count long"
    )
    training_count = when(col("calibrates"), 0).otherwise(col("count"))
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("all"), F.sum(training_count).alias("fitting")
    )
    counts = materialize(counts, "gram-counts")
    histogram = materialize(
        counts.groupBy("lang", "all").agg(count("*").alias("grams")), "count-levels"
    )
    language_budget = max_grams // max(histogram.select("lang").distinct().count(), 1)
    count_desc_window = Window.partitionBy("lang").orderBy(desc("all"))
    histogram = histogram.withColumn(
        "fits",
        when(F.sum("grams").over(count_desc_window) <= language_budget, col("all")),
    )
    min_counts = histogram.groupBy("lang").agg(
        coalesce(F.min("fits"), F.max("all")).alias("threshold")
    )
    frequent = join_dimension(
        counts, materialize(min_counts, "languages"), "lang", spread_by="gram"
    )
    hash_rank = row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64("gram"), "gram")
    )
    frequent = (
        frequent.filter(col("all") >= col("threshold"))
        .withColumn("place", hash_rank)
        .filter(col("place") <= language_budget)
    )
    return (
        frequent.select(counts.columns)
        .toArrow()
        .sort_by([("lang", "ascending"), ("gram", "ascending")])
    )


def _count_ngrams(batches: Batches) -> BatchResults:
    for batch in batches:
        indices_by_key = defaultdict(list)
        for row_index, key in enumerate(
            zip(batch["lang"].to_pylist(), batch["calibrates"].to_pylist())
        ):
            indices_by_key[key].append(row_index)
        for (language, is_calibration), row_indices in indices_by_key.items():
            texts = batch["text"].take(row_indices)
            chunks = (
                extract_char_ngrams(texts[span].to_pylist())[0]
                for span in split_by_text_bytes(texts)
            )
            ngrams, counts = map(
                np.concatenate,
                zip(*(np.unique(chunk, return_counts=True) for chunk in chunks)),
            )
            distinct_ngrams, ngram_indices = np.unique(
                ngrams.view(np.int64), return_inverse=True
            )
            totals = np.bincount(ngram_indices, counts).astype(np.int64)
            yield pa.repeat(language, len(totals)), pa.repeat(
                is_calibration, len(totals)
            ), distinct_ngrams, totals


def _fit_models(counts: pa.Table, count_column: str) -> dict[str, Model]:
    counts = counts.filter(pc.greater_equal(counts[count_column], 1))
    models = {}
    for language in counts["lang"].unique().to_pylist():
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        models[language] = estimate_model(
            language_counts["gram"].to_numpy().view(np.uint64),
            language_counts[count_column].to_numpy(),
        )
    return models


def _prediction_column(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    prepare_session(spark)
    broadcast_identifier = spark.sparkContext.broadcast(identifier)

    @arrow_udf(
        "lang_pred string, score double, cross_entropy double, symbols long, rejected boolean"
    )
    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            _predict(broadcast_identifier.value, texts[span].to_pylist())
            for span in split_by_text_bytes(texts)
        ]
        release_memory()
        return pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

    return predict(columns.text())


def _predict(identifier: LanguageIdentifier, texts: list[str]) -> pa.StructArray:
    has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
    if not identifier.models:
        return pa.array(
            [
                (UNDETERMINED, 0.0, None, 0, rejected)
                for rejected in has_no_letters.tolist()
            ],
            _PREDICTION_TYPE,
        )

    languages = np.array(list(identifier.models), object)
    entropies, symbol_counts = cross_entropies(list(identifier.models.values()), texts)
    best_indices = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    # Symbols are not independent observations, so weight each text by the square root of its length.
    length_weights = np.sqrt(np.maximum(symbol_counts, 1))
    scores = 1 / np.exp2(
        (min_entropies[:, None] - entropies) * length_weights[:, None]
    ).sum(axis=1)
    thresholds = np.array(
        [identifier.limits.get(language, np.inf) for language in languages]
    )
    results = [
        pa.array(
            np.where(has_no_letters, UNDETERMINED, languages[best_indices]), pa.string()
        ),
        pa.array(np.where(has_no_letters, 0.0, scores)),
        pa.array(min_entropies, mask=has_no_letters),
        pa.array(np.where(has_no_letters, 0, symbol_counts)),
        pa.array(
            has_no_letters
            | (
                min_entropies - _LENGTH_SLACK / length_weights
                > thresholds[best_indices]
            )
        ),
    ]
    return pa.StructArray.from_arrays(results, fields=list(_PREDICTION_TYPE))
