"""BPE encoding using a lookup table of distinct words, and decoding using a lookup table of pieces.

1. Spark splits the texts into words and counts them. Each distinct word is encoded once.
2. Word frequencies follow Zipf's law, so the join back to the documents is skewed. The most frequent
   words, up to a byte limit, are broadcast and joined map-side. Only the remaining occurrences, a few
   percent, are shuffle-joined with the word table, and their ids are merged back by position.
3. Ids are decoded by a broadcast join with the id-to-piece table, which is bounded by the vocabulary size.

Both broadcast joins operate directly on Arrow list arrays, because exploding to one row per word or
token would require a sort to reassemble each document.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode_outer,
    floor,
    lit,
    log2,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
)
from tokenizers.decoders import ByteLevel

from obsmart.llm import columns, vocabularies
from obsmart.llm.arrays import to_list_array, list_offsets, lengths_to_offsets
from obsmart.llm.tasks import Batches, BatchResults, map_batches, split_by_cost
from obsmart.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
_IDS_PER_BATCH = 1 << 20
# Hash in chunks, because a hash table uses several times the memory of the words it holds.
_HASH_CHUNK_SIZE = 250_000
_DOCUMENT_KEY_DDL = "document struct<doc_id long, text_hash long>"


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`, without adding special tokens.

    If `decode` is set, a `decoded` column equivalent to `decode_documents` is computed in the same task.

    Null, empty or blank text produces no ids, unless the tokenizer encodes whitespace. Texts and words
    may have any length. Every input row produces one output row, including duplicate rows and rows with
    a duplicate or null id. Other columns are ignored, and empty input returns an empty result.
    """
    sc = documents.sparkSession.sparkContext
    definition = vocabularies.read_tokenizer_definition(tokenizer_file)
    pretokenized = documents.select(
        columns.row_identity_key(), _pretokenize(definition).alias("words")
    )
    definition_bc = sc.broadcast(definition)
    word_table = materialize(
        _build_word_table(pretokenized, definition_bc), "word-table"
    )
    is_frequent = col("count") >= _min_broadcast_count(word_table, broadcast_bytes)
    frequent_bc = sc.broadcast(
        _serialize_words(
            word_table.filter(is_frequent).toArrow().sort_by([("count", "descending")])
        )
    )

    rare_words = map_batches(
        pretokenized,
        partial(_extract_rare_words, frequent_bc),
        f"{_DOCUMENT_KEY_DDL}, position int, word string",
    )
    rare_ids = rare_words.join(word_table.filter(~is_frequent), "word").groupBy(
        "document"
    )
    rare_ids = rare_ids.agg(
        sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
    )

    word_indices = map_batches(
        pretokenized,
        partial(_encode_word_indices, frequent_bc),
        f"{_DOCUMENT_KEY_DDL}, numbers binary",
    )
    joined = word_indices.join(materialize(rare_ids, "rare-words"), "document", "left")
    assemble = partial(
        _assemble_token_ids, frequent_bc, definition_bc if decode else None
    )
    return map_batches(
        joined,
        assemble,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids` as the tokenizer would, keeping special tokens, and return `doc_id` and `decoded`.

    A null or empty array decodes to an empty string. Null or unknown ids within an array are skipped.
    """
    definition_bc = encoded.sparkSession.sparkContext.broadcast(
        vocabularies.read_tokenizer_definition(tokenizer_file)
    )

    def decode_batches(batches: Batches) -> BatchResults:
        for batch in batches:
            for span in split_by_cost(
                np.diff(list_offsets(batch["ids"])), _IDS_PER_BATCH
            ):
                yield batch["doc_id"][span], _decode_ids(
                    definition_bc.value, batch["ids"][span]
                )

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return map_batches(
        encoded.select(columns.doc_id(), ids),
        decode_batches,
        "doc_id long, decoded string",
    )


def _pretokenize(definition: str) -> Column:
    """Split the text at boundaries the tokenizer also uses. The tokenizer may split each word further."""
    tokenizer = vocabularies.load(definition)
    if vocabularies.matches_probe_encoding(
        tokenizer, re.split("[ \n]", vocabularies.PROBE_TEXT)
    ):
        return split(replace(columns.text(), lit("\n"), lit(" ")), " ")
    if vocabularies.matches_probe_encoding(
        tokenizer, re.split(r"(?<=\S)(?=[ \n])", vocabularies.PROBE_TEXT)
    ):
        return split(columns.text(), r"(?U)(?=[ \n])(?<=\S)")
    raise ValueError("the tokenizer has tokens that depend on the neighbouring words")


def _build_word_table(pretokenized: DataFrame, definition_bc: Broadcast) -> DataFrame:
    """Return each distinct `word` with its `count` and token `ids`."""

    def encode_batches(batches: Batches) -> BatchResults:
        for batch in batches:
            words = batch["word"].to_numpy(zero_copy_only=False)
            ids = to_list_array(
                *vocabularies.encode_words(
                    vocabularies.load(definition_bc.value), words
                )
            )
            yield batch["word"], batch["count"], ids

    counts = (
        pretokenized.select(explode_outer("words").alias("word"))
        .groupBy("word")
        .count()
    )
    return map_batches(
        counts, encode_batches, "word string, count long, ids array<int>"
    )


def _min_broadcast_count(word_table: DataFrame, broadcast_bytes: int) -> int:
    """Return the lowest count threshold (at least 2) such that the words reaching it fit in `broadcast_bytes`."""
    entry_bytes = octet_length("word") + 4 * size("ids") + 8
    # Log-scale buckets limit the collect to a few hundred rows, however large the counts are.
    buckets = word_table.groupBy(floor(8 * log2("count"))).agg(
        F.max("count").alias("most"), F.sum(entry_bytes)
    )
    for _, max_count, bucket_bytes in sorted(buckets.collect(), reverse=True):
        broadcast_bytes -= bucket_bytes
        if broadcast_bytes < 0:
            return max_count + 1
    return 2


def _serialize_words(frequent_words: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    table = frequent_words.select(["word", "ids"]).combine_chunks()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def _deserialize_column(frequent_bc: Broadcast, column: str) -> pa.Array:
    return pa.ipc.open_stream(frequent_bc.value).read_all()[column].combine_chunks()


def _lookup_frequent_words(
    batch: pa.RecordBatch, frequent_words: pa.Array
) -> np.ndarray:
    """Return each word's 1-based index in `frequent_words`, or 0 for a rare word.

    `frequent_words` is hashed in chunks, most frequent first. Only unmatched words probe the next chunk.
    """

    def lookup_in_chunk(probe_words: pa.Array, chunk_start: int) -> np.ndarray:
        matches = pc.index_in(
            probe_words, frequent_words[chunk_start : chunk_start + _HASH_CHUNK_SIZE]
        )
        return matches.fill_null(-chunk_start - 1).to_numpy() + (chunk_start + 1)

    words = batch["words"].flatten()
    indices = lookup_in_chunk(words, 0)
    for chunk_start in range(_HASH_CHUNK_SIZE, len(frequent_words), _HASH_CHUNK_SIZE):
        unmatched = np.flatnonzero(indices == 0)
        indices[unmatched] = lookup_in_chunk(words.take(unmatched), chunk_start)
    return indices


def _extract_rare_words(frequent_bc: Broadcast, batches: Batches) -> BatchResults:
    frequent_words = _deserialize_column(frequent_bc, "word")
    for batch in batches:
        offsets = list_offsets(batch["words"])
        rare_positions = np.flatnonzero(
            _lookup_frequent_words(batch, frequent_words) == 0
        )
        row_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
        yield batch["document"].take(row_indices), rare_positions - offsets[
            row_indices
        ], batch["words"].flatten().take(rare_positions)


def _encode_word_indices(frequent_bc: Broadcast, batches: Batches) -> BatchResults:
    """Encode each document as compressed `_lookup_frequent_words` indices, which halves the shuffle size versus text."""
    frequent_words = _deserialize_column(frequent_bc, "word")
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        indices = _lookup_frequent_words(batch, frequent_words).astype(
            "<i4", copy=False
        )
        doc_ranges = pairwise(list_offsets(batch["words"]).tolist())
        yield batch["document"], [
            compressor.compress(indices[start:end].tobytes())
            for start, end in doc_ranges
        ]


def _assemble_token_ids(
    frequent_bc: Broadcast, definition_bc: Broadcast | None, batches: Batches
) -> BatchResults:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        frequent_ids = _deserialize_column(frequent_bc, "ids")
        rare_offsets = len(frequent_ids) + list_offsets(batch["rare_ids"])
        ids_by_word = pa.concat_arrays(
            [frequent_ids, batch["rare_ids"].flatten().cast(frequent_ids.type)]
        )
        compressed_frames = batch["numbers"].to_pylist()
        for span in split_by_cost(
            [zstandard.frame_content_size(frame) for frame in compressed_frames],
            _IDS_PER_BATCH,
        ):
            doc_buffers = [
                decompressor.decompress(frame) for frame in compressed_frames[span]
            ]
            word_indices = np.frombuffer(b"".join(doc_buffers), "<i4") - 1
            # `rare_ids` is sorted by position, so rare words can be assigned consecutive indices.
            word_indices[word_indices < 0] = np.arange(
                rare_offsets[span.start], rare_offsets[span.stop]
            )
            word_token_ids = ids_by_word.take(word_indices)
            doc_offsets = lengths_to_offsets(
                [len(buffer) // 4 for buffer in doc_buffers]
            )
            ids = to_list_array(
                word_token_ids.flatten(), list_offsets(word_token_ids)[doc_offsets]
            )
            doc_ids = batch["document"].field("doc_id")[span]
            yield (
                (doc_ids, ids)
                if definition_bc is None
                else (doc_ids, ids, _decode_ids(definition_bc.value, ids))
            )


@lru_cache(maxsize=2)
def _build_piece_table(definition: str) -> pa.RecordBatch:
    """Build the `id`-to-`piece` lookup table. Byte-level pieces are stored as raw bytes, ready to concatenate."""
    tokenizer = vocabularies.load(definition)
    vocabulary = tokenizer.get_vocab()
    pieces = (
        map(vocabularies.piece_bytes, vocabulary)
        if isinstance(tokenizer.decoder, ByteLevel)
        else vocabulary
    )
    return pa.record_batch({"id": list(vocabulary.values()), "piece": list(pieces)})


def _decode_ids(definition: str, ids: pa.ListArray) -> pa.Array:
    """Map ids to pieces with an order-preserving inner hash join, then detokenize as the tokenizer would."""
    piece_table = _build_piece_table(definition)
    decoder = vocabularies.load(definition).decoder
    matches = pc.index_in(ids.flatten(), piece_table["id"].cast(ids.type.value_type))
    offsets = list_offsets(ids)
    offsets -= np.searchsorted(np.flatnonzero(matches.is_null()), offsets)
    pieces = to_list_array(piece_table["piece"].take(matches.drop_null()), offsets)
    if isinstance(decoder, ByteLevel):
        return pa.array(
            text.decode(errors="replace")
            for text in pc.binary_join(pieces, b"").to_pylist()
        )
    return (
        pc.binary_join(pieces, " ")
        if decoder is None
        else pa.array(map(decoder.decode, pieces.to_pylist()))
    )
