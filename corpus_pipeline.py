"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes `(spark, docs_df, sf_dir)` and consumes the full output of the previous stage. Every
stage except the last preserves the input columns. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from obsmart.llm.language_id import drop_rejected, train_identifier
from obsmart.llm.line_templates import drop_recurring_lines
from obsmart.llm.mixing import mix_sources
from obsmart.llm.near_duplicates import drop_near_duplicates
from obsmart.llm.queries import MIXTURE_OPTIONS, WORD_TOKENIZER, read_documents
from obsmart.llm.vocabularies import tokenizer_path
from obsmart.llm.word_bpe import encode_documents
from obsmart.sources.scratch import new_scratch_path, load_or_compute


def keep_known_languages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    A text is rejected if it matches no known language, is null or contains no letters. Unlabelled
    documents are classified the same way. Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs_df, train_identifier(docs_df))


def remove_boilerplate(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match recurring templates, and drop documents left with only whitespace.

    The first document containing a template keeps its lines, so one copy of a frequently
    near-duplicated text is retained. `n_chars` is recomputed for modified texts. Null, empty and
    unmodified texts are kept.
    """
    packed_df = docs_df.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("original")
    )
    cleaned_df = drop_recurring_lines(packed_df, keep_first=True)
    is_modified = size("dropped_lines") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        row = row.withField(
            "n_chars",
            when(is_modified, length("text")).otherwise(col("original.n_chars")),
        )
    return (
        cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_per_class(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Rows with the same id and text collapse to one. Rows with a null id are always kept, and null or
    blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs_df)


def mix(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target. A row appears at most twice and keeps its id."""
    return mix_sources(docs_df, **MIXTURE_OPTIONS)


def tokenize(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, treating null text as empty.

    Returns `doc_id`, `n_tokens`, the token `ids` and their `decoded` text.
    """
    encoded_df = encode_documents(docs_df, tokenizer_path(WORD_TOKENIZER), decode=True)
    return encoded_df.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_per_class),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result as Parquet.

    Results are written to `output_dir`, which defaults to a new directory in the shared scratch space.
    Pass the directory of an interrupted run to resume after its last completed stage. Use a separate
    directory for each input dataset.
    """
    docs_df = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs_df = load_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs_df, sf_dir)
        )
    return docs_df
