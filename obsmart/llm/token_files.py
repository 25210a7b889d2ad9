"""Write a corpus as binary token ID files ordered by `doc_id`, and read them back.

Documents are range-partitioned once. Each task tokenizes its partition and streams it to size-bounded
files (see `token_format`), so token IDs never pass through the JVM or a shuffle. The manifest lists
each file with its starting token offset. It is written last and acts as the commit marker: files from
failed or duplicate task attempts have unique names and are never listed.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from obsmart.llm import columns, vocabularies
from obsmart.llm.tasks import Batches, BatchResults, map_batches, rebatch_by_text_bytes
from obsmart.llm.token_format import TokenFileReader, token_id_dtype, serialize_index
from obsmart.operators.sizing import estimate_shuffle_partitions
from obsmart.sources import files
from obsmart.sources.scratch import materialize

_MANIFEST_DIR = "manifest"
_ENCODE_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 128 << 20
# Python object overhead per cached word, excluding its content.
_CACHE_ENTRY_BYTES = 120
_TOKENS_PER_READ = 2 << 20
# Bytes that can end a UTF-8 whitespace character, so a split after one might follow whitespace.
# All whitespace code points are below U+3001.
_WHITESPACE_LAST_BYTE_MASK = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


def write_token_files(
    documents_df: DataFrame,
    tokenizer_file: str,
    output_dir: str,
    eos_id: int = 0,
    tokens_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and write files of up to roughly `tokens_per_file` tokens.

    `output_dir` must be new or empty, and on a file system accessible to both Spark and PyArrow. Returns
    the manifest: one row per `file` with `first_doc_id`, `last_doc_id`, `documents`, `tokens` and `start`.

    Null or empty text is stored as just the EOS token, and a document is never split across files.
    Rows with duplicate IDs are all stored, ordered by text. Rows with a null ID cannot be ordered and
    are dropped. Other columns are ignored. Empty input produces no token files.
    """
    spark = documents_df.sparkSession
    tokenizer_json = vocabularies.read_tokenizer_definition(tokenizer_file)
    probe_words, _ = _pretokenize(pa.array([vocabularies.PROBE_TEXT]))
    if not vocabularies.matches_probe_encoding(
        vocabularies.load(tokenizer_json), probe_words.to_pylist()
    ):
        raise ValueError(
            f"{tokenizer_file} has tokens that depend on the neighbouring words"
        )
    if files.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.create_directory(spark, output_dir)

    texts_df = documents_df.filter("doc_id is not null").select(
        columns.doc_id(), columns.text()
    )
    sorted_df = texts_df.repartitionByRange(
        estimate_shuffle_partitions(texts_df), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    write_func = partial(
        _write_partition,
        tokenizer_broadcast,
        files.qualify_path(spark, output_dir),
        eos_id,
        tokens_per_file,
    )
    schema = (
        "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
    )
    manifest_df = materialize(map_batches(sorted_df, write_func, schema), "token-files")
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(
        f"{output_dir}/{_MANIFEST_DIR}"
    )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{_MANIFEST_DIR}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    `ids` holds the token IDs, including the EOS token, packed as little-endian uint32 values.
    """
    manifest_df = read_manifest(spark, input_dir).select("file", "start")
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        partitioned_df, partial(_read, files.qualify_path(spark, input_dir)), schema
    )


class _CachingEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        self.ids_as = token_id_dtype(max(tokenizer.get_vocab_size() - 1, eos_id))
        self._tokenizer, self._end_id = tokenizer, eos_id
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with EOS appended to each text, and the token count per text."""
        words, word_offsets = _pretokenize(texts)
        dict_array = words.dictionary_encode()
        packed_ids = self._packed_ids(dict_array.dictionary).take(dict_array.indices)
        token_offsets = (
            np.frombuffer(packed_ids.buffers()[1], np.int64)[word_offsets]
            // self.ids_as.itemsize
        )
        token_ids = np.frombuffer(
            packed_ids.buffers()[2], self.ids_as, token_offsets[-1]
        )
        return (
            np.insert(token_ids, token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        # Evict in LIFO order, since frequent words tend to be cached early.
        while self._known_bytes > _MAX_CACHE_BYTES:
            self._known_bytes -= _CACHE_ENTRY_BYTES + sum(
                map(len, self._known.popitem())
            )
        words = words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(packed_ids, None)
        new_words = words[is_cache_miss]
        token_ids, offsets = vocabularies.encode_words(self._tokenizer, new_words)
        token_bytes = token_ids.astype(self.ids_as).tobytes()
        encoded_words = (
            token_bytes[start:end]
            for start, end in pairwise((offsets * self.ids_as.itemsize).tolist())
        )
        packed_ids[is_cache_miss] = np.fromiter(encoded_words, object, len(new_words))
        self._known.update(zip(new_words, packed_ids[is_cache_miss]))
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(new_words)
            + sum(map(len, new_words))
            + len(token_bytes)
        )
        return pa.array(packed_ids, pa.large_binary())


@lru_cache(maxsize=1)
def _get_encoder(output_dir: str, tokenizer_json: str, eos_id: int) -> _CachingEncoder:
    """Return one encoder per worker process and output directory, so that tasks share its word cache."""
    return _CachingEncoder(vocabularies.load(tokenizer_json), eos_id)


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Splits occur at the start of a whitespace run and before a period or comma that follows a letter.
    """
    text_offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    text_bytes = np.frombuffer(texts.buffers()[2], np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    space_idx = np.flatnonzero(
        (text_bytes[1:] == ord(" ")) | (text_bytes[1:] == ord("\n"))
    )
    is_boundary[space_idx + 1] = ~_WHITESPACE_LAST_BYTE_MASK[text_bytes[space_idx]]
    punctuation_idx = np.flatnonzero(
        (text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))
    )
    is_boundary[punctuation_idx + 1] = np.strings.isalpha(
        text_bytes[punctuation_idx].view("S1")
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_bytes)
    )
    return words, np.searchsorted(boundaries, text_offsets - text_offsets[0])


def _write_partition(
    tokenizer_broadcast: Broadcast,
    output_dir: str,
    eos_id: int,
    tokens_per_file: int,
    batches: Batches,
) -> BatchResults:
    encoder = _get_encoder(output_dir, tokenizer_broadcast.value, eos_id)

    def encode_batches() -> Iterable[tuple]:
        total_tokens = 0
        for batch in rebatch_by_text_bytes(
            batches, min(_ENCODE_BATCH_BYTES, tokens_per_file)
        ):
            token_ids, lengths = encoder.encode(batch["text"].cast(pa.string()))
            yield total_tokens // tokens_per_file, batch[
                "doc_id"
            ].to_numpy().copy(), lengths, token_ids
            total_tokens += len(token_ids)

    for file_idx, encoded_batches in groupby(encode_batches(), itemgetter(0)):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex[:12]}.bin"
        fs, path = FileSystem.from_uri(f"{output_dir}/{file_name}")
        index_entries = []
        with fs.open_output_stream(path) as output:
            for _, doc_ids, lengths, token_ids in encoded_batches:
                output.write(token_ids)
                index_entries.append((doc_ids, lengths))
            doc_ids, lengths = map(np.concatenate, zip(*index_entries))
            output.write(serialize_index(doc_ids, lengths, encoder.ids_as))
        yield [file_name], doc_ids[:1], doc_ids[-1:], [len(lengths)], [lengths.sum()]


def _read(input_dir: str, batches: Batches) -> BatchResults:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, path = FileSystem.from_uri(f"{input_dir}/{entry['file']}")
        with fs.open_input_file(path) as source:
            reader, start = TokenFileReader(source), 0
            while start < len(reader):
                target_offset = reader.boundaries[start] + _TOKENS_PER_READ
                stop = bisect_left(
                    reader.boundaries, target_offset, start + 1, len(reader)
                )
                doc_ids, offsets, token_ids = reader.read(start, stop)
                byte_offsets = pa.py_buffer(4 * (offsets - offsets[0]))
                buffers = [None, byte_offsets, pa.py_buffer(token_ids.astype("<u4"))]
                packed_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(doc_ids), buffers
                )
                yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), packed_ids
                start = stop
