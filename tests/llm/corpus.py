"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": ["sk", "or", "vin", "the", "ald", "ry", "gren", "ow", "hal", "st"],
    "south": ["la", "mi", "ño", "que", "ra", "di", "zu", "pa", "ció", "be"],
    "east": ["ка", "ро", "ни", "ще", "ву", "да", "лы", "то", "мя", "зо"],
}

# Edge cases for text splitting, normalization and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "  two  spaces \n and\ttabs\r\n\x0b\x0c ",
    "It's ΣΟΦΟΣ İstanbul's 12,345.6 naïve café ́x ﬁn",
    "no break   wide　 　gap  line\x85 \x1c end\x00nul",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n<|ENDOFTEXT|>",
    "漢字かな交じり文 🙂🙂 👩‍👩‍👧 à  à\n\nà",
    "e.g. www.example.org,... wait.'s it's,'ll a.\nb x.5",
    "x" * 20_000,
]


def generate_text(seed, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng.random(), 1) + "q"
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from tuples of the leading columns. The remaining columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_embeddings_df(spark, rows, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_extra_columns(df, *names: str):
    """Add a literal column for each of `names`, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' as `{name}`" for name in names))


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
