"""Synthetic texts and small DataFrames for tests."""

import random

import pyarrow as pa

from tests.compare import records

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zü".split()


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` after ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for word in generate_words(f"edit {seed}", n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[word + "q"], [word + "q", words[index]], []]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "a\x00b",
    "😀 é\u00a0É\u2028\ufeffß",
    "w" * 30_000,
    generate_prose("long", 60_000),
]


def documents(spark, texts, ids=None, **extra):
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and constant ``extra`` columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array([value] * len(texts), pa.string())
            for name, value in extra.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_labels_df(spark, **labels):
    """Create a DataFrame with a sequential ``doc_id`` starting at 0 and the given label columns."""
    columns = {name: pa.array(values, pa.int32()) for name, values in labels.items()}
    ids = pa.array(range(len(next(iter(labels.values())))), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, **columns}))


def collect_sorted_by_id(df, id_column="doc_id"):
    return sorted(records(df), key=lambda row: (row[id_column] is None, row[id_column]))
