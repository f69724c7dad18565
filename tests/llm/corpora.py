"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = """
    row document spans cut cohort counts kept distance root fingerprint offset length n_words ids
    verdict payload content page dotted.name
""".split()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate sentences of synthetic words, a few per line, with Zipf-like word frequencies."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        rank = int(vocabulary ** rng.random())
        word = "".join(random.Random(rank).choices("aeioulmnrstkp", k=3 + rank % 6))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 7, 3])[0])
    return "".join(words).strip()


def edge_case_rows():
    """Return (id, text) rows with nulls, empty and very long texts, and duplicate IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (5, "x" * 100_000),
        (6, generate_text(6, 40_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 90)),
        (8, generate_text(9, 70)),
        (None, generate_text(10, 60)),
        (None, generate_text(11, 60)),
        (None, None),
        (-(2**63), "Größe ΣΑΣ 日本語 🙂 é \x00 İ <|endoftext|> it's  2024 " * 12),
    ]


def table(spark, rows, id_column="doc_id", text_column="text", **extra_columns):
    """Create a three-partition DataFrame from (id, text) rows.

    The result also includes ``extra_columns`` and ``CONFLICTING_COLUMNS``.
    """
    columns = {
        id_column: pa.array([row[0] for row in rows], pa.int64()),
        text_column: pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def create_docs_with_ids(spark, texts, **kwargs):
    return table(spark, list(enumerate(texts)), **kwargs)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
