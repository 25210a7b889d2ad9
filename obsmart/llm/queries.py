"""Queries that run each operator with production settings on a directory's `documents` and `embeddings`.

Each function takes `(spark, data_dir)`. Queries that write files use the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from obsmart.llm.language_id import identify_languages, train_identifier
from obsmart.llm.licenses import scan_licenses
from obsmart.llm.line_templates import drop_recurring_lines
from obsmart.llm.mixing import plan_mixture
from obsmart.llm.near_duplicates import near_duplicate_classes
from obsmart.llm.sharding import write_shards
from obsmart.llm.subspace_join import find_embedding_duplicates
from obsmart.llm.token_files import read_token_files, write_token_files
from obsmart.llm.top_k import quantize_embeddings, top_inner_products
from obsmart.llm.vocabularies import tokenizer_path
from obsmart.llm.word_bpe import encode_documents
from obsmart.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIXTURE_OPTIONS = {"weights": (3, 1, 2), "total_share": 1.5, "max_copies": 2}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicate_classes(read_documents(spark, data_dir))


# Brute-force comparison of every pair of documents that share a shingle.
NEAR_DUPLICATE_CLASSES_SQL = r"""
with recursive split as (
    select doc_id, regexp_extract_all(lower(text), '\S+') as words from documents where len(words) > 0
), bags as (
    select doc_id, shingle, count(*) as weight, sum(count(*)) over (partition by doc_id) as total
    from (select doc_id, unnest([hash(array_to_string(words[n : n + 4], ' '))
                                 for n in generate_series(1, greatest(len(words) - 4, 1))]) as shingle from split)
    group by doc_id, shingle
), links as (
    select a.doc_id as a, b.doc_id as b from bags a join bags b using (shingle) group by 1, 2, a.total, b.total
    having 9 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total)
), reached as (
    select doc_id, doc_id as other from documents union select doc_id, b from reached join links on a = other
)
select doc_id, min(other) as class_id, min(other) = doc_id as kept from reached group by doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate removed, along with the removed line numbers."""
    return drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 25% split, selected by ID hash, is held out from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents_df = read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_identifier(documents_df.filter("not held_out"))
    return identify_languages(documents_df.drop("lang"), model).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with match positions and license text coverage."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        output_dir,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as size-bounded shards and read back each document's shard assignment."""
    sharded_df = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id", "bytes", "shard", "depth", "shard_bytes", "oversized"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether deduplication keeps it."""
    return find_embedding_duplicates(read_embeddings(spark, data_dir))


EMBEDDING_COMPONENTS_SQL = """
with recursive usable as (
    select vec_id, embedding::double[] as vector from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding) and len([x for x in embedding if x != 0]) > 0
), links as (
    select a.vec_id as a, b.vec_id as b from usable a join usable b
    on a.vec_id != b.vec_id and list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached as (
    select vec_id, vec_id as other from embeddings union select vec_id, b from reached join links on a = other
)
select vec_id, (select count(*) from links where a = vec_id) as n_links, min(other) as component_id,
       min(other) = vec_id as kept
from reached group by vec_id
"""


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for each vector whose ID is a multiple of 100."""
    df = read_embeddings(spark, data_dir)
    return top_inner_products(
        quantize_embeddings(df.filter("vec_id % 100 = 0")), quantize_embeddings(df)
    )


TOP_INNER_PRODUCTS_SQL = """
with usable as (
    select vec_id, [floor(1024 * x::double) for x in embedding] as vector from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
), scored as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
    from usable q join usable c on q.vec_id != c.vec_id where q.vec_id % 100 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored qualify rank <= 10
"""


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of both results."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), tokenizer_file, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mixture, with its source's size and target."""
    mixture_df = plan_mixture(read_documents(spark, data_dir), **MIXTURE_OPTIONS)
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


SOURCE_SIZES_SQL = r"""
with sized as (
    select doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size from documents
)
select doc_id, size, (sum(size) over (partition by source))::bigint as source_size from sized
"""
