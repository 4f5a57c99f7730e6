import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from placeknot.llm import near_duplicates
from placeknot.llm.components import find_connected_components
from placeknot.llm.darts import Shingles
from placeknot.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from placeknot.sources.literals import literal_table
from tests import brute_force
from tests.llm.corpus import rows_by_doc_id, documents, prose


def weights(text):
    words = text.lower().split()
    return {
        shingle: 1 + math.log(n)
        for shingle, n in Counter(zip(*(words[i:] for i in range(5)))).items()
    }


def jaccard(left, right):
    overlap = sum(
        min(weight, right.get(shingle, 0)) for shingle, weight in left.items()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def min_id_by_component(edges, ids):
    return {n: n for n in ids} | {
        n: min(component)
        for component in brute_force.components(edges)
        for n in component
    }


def test_signature_match_rate_approximates_weighted_jaccard():
    rng, base = random.Random(0), prose(1, 300)
    texts = [
        base,
        apply_random_edits(rng, base, 3),
        apply_random_edits(rng, base, 25),
        f"{base} " * 3,
        base[:400],
        prose(2),
        base.upper(),
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    expected = np.array(
        [[jaccard(weights(left), weights(right)) for right in texts] for left in texts]
    )
    signatures = shingles.signatures(4096)
    assert np.allclose(shingles.similarities(), expected)
    assert (
        np.abs((signatures[:, None] == signatures).mean(axis=2) - expected).max() < 0.03
    )
    assert (
        Shingles.of(pa.array(texts[4:5]), 5).signatures(4096) == signatures[4]
    ).all()


@pytest.mark.parametrize("block_texts", [6, 256])
def test_clusters_match_all_pairs_comparison(spark, block_texts):
    rng = random.Random(1)
    dense_cluster = [
        apply_random_edits(rng, prose(1, 150), rng.randint(0, 4)) for _ in range(120)
    ]
    edit_chain = [prose(2, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    peripheral_duplicates = [
        apply_random_edits(rng, text, 1) for text in dense_cluster[:30]
    ]
    texts = [
        *dense_cluster,
        *edit_chain,
        *peripheral_duplicates,
        *map(prose, range(10, 40)),
    ]
    rng.shuffle(texts)
    shingle_weights = list(map(weights, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(shingle_weights[a], shingle_weights[b]) >= 0.8
    ]
    actual = rows_by_doc_id(
        cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_texts=block_texts)
        )
    )
    assert {n: row.class_id for n, row in actual.items()} == min_id_by_component(
        edges, range(len(texts))
    )


def test_documents_sharing_only_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    original_fn = near_duplicates._tiles_across_blocks
    captured_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_tiles_across_blocks",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    texts = [f"{prose(0, 150)} {prose(n, 45, 'south')}" for n in range(300)]
    assert (
        cluster_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_texts=16)
        )
        .filter("NOT kept")
        .isEmpty()
    )
    assert [df.count() for df in captured_dfs] == [0]


def test_deduplication_handles_edge_case_rows(spark):
    long_text = prose(3, 60_000)
    words = [f"w{n}" for n in range(14)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two words!"),
        (7, "???"),
        (8, "!!!"),
        (10, prose(1)),
        (10, prose(1)),
        (11, prose(1)),
        (None, prose(1)),
        (20, long_text),
        (21, long_text + " end"),
        (22, long_text[: len(long_text) // 2] + prose(4, 30_000)),
        (30, " ".join(words)),
        (31, " ".join(words[:12])),
        (32, " ".join(words[3:])),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 6, 7, 8, 10, 10, None, 20, 22, 30, 32]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_shuffled_chain_forms_one_connected_component(spark):
    ids = random.Random(2).sample(range(1000), 200)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])] + [
        (2002, 2001),
        (2002, 2000),
    ]
    actual = dict(
        find_connected_components(
            literal_table(spark, edges, "doc_id long, class_id long")
        ).collect()
    )
    assert actual == {
        n: min_id for n, min_id in min_id_by_component(edges, []).items() if n != min_id
    }
