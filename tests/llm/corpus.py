"""Small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "node component bucket salt digest signature score spans clauses block trains rank shard hash slot rate copies "
    "row key feature word token length start vector family kept depth"
).split()


def generate_text(rng, n_words, letters="abdeiklmnorstu", vocabulary=2000):
    """Generate text from the given letters with a Zipf-like word frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(letters[int(digit) % len(letters)] for digit in str(rank * 7919))
        for rank in ranks
    )


LONG_TEXT = generate_text(Random(0), 400_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "ÄB ÄB äb\u00a0x \U0001f33f"),
    (9005, "twice the very same row here"),
    (9005, "twice the very same row here"),
    (None, "a row without any id"),
    (-9006, LONG_TEXT),
]


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def embeddings(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "vec_id long, embedding array<double>, label int"
        ).coalesce(3)
    )


def read_sample_rows(folder, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def smallest_reachable(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
