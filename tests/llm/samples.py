"""A small synthetic test corpus with a high density of edge cases.

Texts are drawn from a small pool of words, lines and passages, so exact duplicates,
near-duplicates and repeated passages are frequent.
"""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

WORDS = [f"w{number}" for number in range(300)]
WORDS += [
    "The",
    "the",
    "THE",
    "É",
    "é",
    "naïve",
    "日本語",
    "🎓",
    "a\u00a0b",
    "x" * 70,
    "\x00",
    "#|",
]
SEPARATORS = [" "] * 60 + ["  ", "\n", "\n", "\n", "\t", "\r\n", "\x0b", "\x0c"]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "variant",
    "rest",
    "keep",
    "spans",
    "size",
    "language",
    "ids",
    "count",
    "a.b",
]
CONFLICTING_COLUMN_NAMES += [
    "n_lines",
    "N_WORDS",
    "score",
    "kept",
    "signature",
    "partition",
    "start",
    "fold",
]


def generate_text(rng, n_words):
    separators = rng.choices(SEPARATORS, k=n_words)
    return "".join(
        word + sep for word, sep in zip(rng.choices(WORDS, k=n_words), separators)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(WORDS, k=rng.randrange(2))
    return " ".join(words)


def make_edge_case_documents(seed=1):
    """Generate the edge-case corpus as (doc_id, text) pairs."""
    rng = random.Random(seed)
    lines = [" ".join(rng.choices(WORDS, k=rng.randrange(7, 16))) for _ in range(12)]
    texts = [generate_text(rng, rng.randrange(1, 150)) for _ in range(25)]
    for _ in range(110):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(6)))
    for _ in range(50):
        sampled_lines = rng.choices(lines, k=rng.randrange(4))
        sampled_lines = [rng.choice(["", " ", "\t"]) + line for line in sampled_lines]
        texts.append(
            "\n".join([*sampled_lines, rng.choice(texts)[:300], lines[0].upper()])
        )
    texts += [
        None,
        None,
        "",
        " \n\t",
        "\n",
        "one",
        "One",
        "one two",
        "la " * 60,
        "la " * 40,
    ]
    long_text = generate_text(rng, 20_000)
    texts += [long_text, apply_random_edits(rng, long_text, 30), "z" * 50_000]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    id_cases = [
        (docs[3][0], texts[30]),
        (docs[4][0], generate_text(rng, 40)),
        (2**62, texts[5]),
    ]
    return (
        docs + docs[:4] + id_cases + [(None, texts[6]), (None, None), (None, lines[0])]
    )


def table(spark, docs, clashing=False):
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    ids, texts = zip(*docs) if docs else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if clashing}
    )
