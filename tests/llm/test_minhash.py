"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from bookfeed.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from bookfeed.llm.queries import text_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    smallest_reachable,
    tokenize,
)


def shingles(text, size):
    words = tokenize(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(rows, size=4):
    shingled_docs = [(doc_id, shingles(text, size)) for doc_id, text in rows]
    eligible_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if doc_id is not None and shingle_set
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(eligible_docs, 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = smallest_reachable((doc_id for doc_id, _ in shingled_docs), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingled_docs
    ]


def apply_random_edits(random, text, n_edits):
    words = text.split()
    for i in random.sample(range(len(words)), n_edits):
        words[i] = f"edit{random.random()}"
    return " ".join(words)


def test_sample_groups_match_brute_force(spark, sample_folder):
    expected = brute_force_dedup(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(collect_rows(text_duplicates(spark, sample_folder)), expected)


def test_handles_large_clusters_transitive_chains_borderline_pairs_and_edge_cases(
    spark,
):
    random = Random(3)
    base_text = generate_text(random, 150)
    chain = [generate_text(random, 120)]
    for _ in range(30):
        chain.append(apply_random_edits(random, chain[-1], 2))
    unique_words = [f"w{n}" for n in range(103)]
    texts = [
        *(
            apply_random_edits(random, base_text, random.randint(1, 6))
            for _ in range(250)
        ),
        *chain,
        *(" ".join(unique_words[:size]) for size in (103, 83, 66)),
        *["Short ONE", "short\none", "short", "short one more"],
        *[generate_text(random, 40)] * 150,
        apply_random_edits(random, LONG_TEXT, 50),
    ]
    rows = [
        *zip(random.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (9005, chain[0]),
        (9010, None),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, rows), MinHashConfig(shingle_words=4), block_size=16
    )
    assert_same_rows(collect_rows(groups_df), brute_force_dedup(rows))


def test_signatures_estimate_jaccard_similarity():
    config = MinHashConfig(shingle_words=1, bands=200)
    texts = [
        " ".join(map(str, range(start, start + 50_000)))
        for start in (0, 10_000, 90_000)
    ]
    first, *others = config.signatures(config.shingle_sets(pa.array(texts)))
    assert np.allclose(
        [(first == other).mean() for other in others], [2 / 3, 0], atol=0.05
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(1), 200)
    docs = documents(
        spark, [(2, text), (1, text + " more"), (3, text.upper()), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "text"),
        {(1, text + " more"), *EDGE_CASE_ROWS},
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
