"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import lsh_forest, rows
from riskloom.llm.block_links import find_core
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import drop_near_duplicates, link_documents
from riskloom.llm.jobs import link_near_duplicates
from riskloom.llm.lsh_forest import LshForest
from riskloom.llm.shingles import compute_shingle_sets
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, shingles
from tests.support import collect_sorted


def brute_force_jaccard_join(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    link_counts = dict.fromkeys(shingle_sets, 0)
    duplicate_counts = dict.fromkeys(shingle_sets, 0)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if 5 * min(len(set_a), len(set_b)) < 4 * max(len(set_a), len(set_b)):
            continue
        if 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b)):
            for doc_id in (a, b):
                link_counts[doc_id] += 1
                duplicate_counts[doc_id] += set_a == set_b
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, min(components[n]), link_counts[n], duplicate_counts[n], len(components[n]))
        for n in shingle_sets
    )


def mutate_words(words, num_changes, seed):
    mutated = list(words)
    for i, word in zip(
        random.Random(seed).sample(range(len(mutated)), num_changes),
        random_words(num_changes, seed + 1000),
    ):
        mutated[i] = word
    return " ".join(mutated)


def test_links_are_exact_for_dense_clusters_chains_and_borderline_pairs(
    frame, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "PART_SETS", 40)
    monkeypatch.setattr(lsh_forest, "BLOCK_SETS", 32)
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", 0)
    base = random_words(120, 1)
    chain = random_words(400, 2)
    passage = random_words(60, 3)
    texts = [mutate_words(base, 1 + seed % 3, seed) for seed in range(150)]
    texts += [" ".join(base)] * 150 + ["\n".join(base).upper()]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(passage + random_words(5 + seed, seed + 50)) for seed in range(50)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j",
        *EDGE_CASE_TEXTS,
    ]
    texts += [mutate_words(random_words(60_000, 4), 100, seed) for seed in range(2)]
    random.Random(0).shuffle(texts)
    assert collect_sorted(
        link_documents(frame(enumerate(texts)))
    ) == brute_force_jaccard_join(enumerate(texts))


def test_core_optimization_preserves_links_and_components(
    frame, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "CROWD_SETS", 10)
    monkeypatch.setattr(lsh_forest, "PART_SETS", 40)
    monkeypatch.setattr(lsh_forest, "BLOCK_SETS", 32)
    base = random_words(220, 7)
    unrelated = random_words(220, 8)
    variant = mutate_words(base, 3, 999).split()
    texts = [
        mutate_words(words, 1 + seed % 5, seed)
        for words in (base, variant, unrelated)
        for seed in range(120)
    ]
    texts += texts[::7]
    random.Random(1).shuffle(texts)
    docs_df = frame(enumerate(texts))
    expected = brute_force_jaccard_join(enumerate(texts))
    assert collect_sorted(link_documents(docs_df)) == expected
    assert [row[0] for row in collect_sorted(drop_near_duplicates(docs_df))] == sorted(
        {row[1] for row in expected}
    )


def test_dense_near_duplicate_cluster_is_linked_without_candidate_pairs(
    frame, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "BLOCK_SETS", 128)
    candidate_dfs = []
    original_candidates = LshForest.candidates

    def spy_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(LshForest, "candidates", spy_candidates)
    base = random_words(200, 9)
    docs_df = frame(
        (n, " ".join([*base[: n % 200], f"copy{n}", *base[n % 200 + 1 :]]))
        for n in range(900)
    )
    assert collect_sorted(link_documents(docs_df)) == [
        (n, 0, 899, 0, 900) for n in range(900)
    ]
    assert candidate_dfs[0].isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_all_core_pairs_meet_similarity_threshold(threshold):
    texts = [
        mutate_words(random_words(300, 10), seed % 12, seed) for seed in range(120)
    ]
    block = pa.table({"node": range(120), "copies": [1] * 120, "text": texts})
    core, chained_core = (
        find_core(block, threshold, 5, chained)["node"].to_pylist()
        for chained in (False, True)
    )
    assert 1 < len(core) < len(chained_core) and set(core) < set(chained_core)
    assert all(
        len(a & b) / len(a | b) >= threshold
        for a, b in combinations([shingles(texts[n]) for n in core], 2)
    )


def test_unrelated_texts_have_no_core():
    block = pa.table({"node": range(3), "copies": [1] * 3, "text": ["one", "two", ""]})
    assert not len(find_core(block, 0.8, 5, chained=True))


def test_job_matches_brute_force(spark, data_dir, documents):
    expected = brute_force_jaccard_join(
        (document["doc_id"], document["text"]) for document in documents
    )
    assert collect_sorted(link_near_duplicates(spark, data_dir)) == expected


def test_deduplication_keeps_one_full_row_with_duplicate_and_null_ids(frame):
    words = random_words(200, 5)
    original = " ".join(words)
    similar = mutate_words(words, 1, 0)
    unrelated = "something else entirely"
    docs_df = frame(
        [
            (7, original),
            (7, original),
            (None, original),
            (9, similar),
            (7, unrelated),
            (None, "alone"),
            (3, None),
            (4, ""),
        ]
    )
    deduped_df = drop_near_duplicates(
        docs_df.withColumns({"row": lit("r"), "row_key": lit("k")})
    )
    assert deduped_df.columns == ["doc_id", "text", "row", "row_key"]
    assert [row[:2] for row in collect_sorted(deduped_df)] == [
        (None, "alone"),
        (3, None),
        (7, unrelated),
        (7, original),
    ]


def test_empty_input_returns_no_rows(frame):
    assert link_documents(frame([])).count() == 0


def test_prefix_collision_rate_matches_theoretical_probability():
    texts = []
    for seed in range(400):
        words = random_words(104, seed)
        texts += [" ".join(words[:94]), " ".join(words[10:])]
    signatures, _ = LshForest().sign(*compute_shingle_sets(pa.array(texts), 5))
    hashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        400, 2, 32, 8
    )
    prefix_matches = np.logical_and.accumulate(hashes[:, 0] == hashes[:, 1], axis=2)
    assert prefix_matches.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, 9), abs=0.015
    )
    assert prefix_matches[:, :, 5].any(axis=1).all()


def test_skewed_trees_use_longer_prefixes_at_same_recall():
    skewed_counts = {(0, depth): 10.0 ** (18 - depth) for depth in range(9)}
    default_depths = LshForest().prefix_depths({})
    adapted_depths = LshForest().prefix_depths(skewed_counts)
    assert max(default_depths) - min(default_depths) <= 1 and adapted_depths[
        0
    ] == 8 > max(adapted_depths[1:])
    assert all(
        math.prod(1 - 0.8**depth for depth in depths) < 1e-5
        for depths in (default_depths, adapted_depths)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1)


def test_only_false_positive_pairs_increase_prefix_depth(frame, monkeypatch):
    recorded_depths = []
    original_prefix_depths = LshForest.prefix_depths
    default_depths = LshForest().prefix_depths({})

    def spy_prefix_depths(*args):
        recorded_depths.append(original_prefix_depths(*args))
        return recorded_depths[-1]

    monkeypatch.setattr(LshForest, "prefix_depths", spy_prefix_depths)
    words = random_words(224, 11)
    texts = [
        " ".join([*base, f"copy{n}"])
        for base in (words[:204], words[20:])
        for n in range(200)
    ]
    assert collect_sorted(link_documents(frame(enumerate(texts)))) == [
        (n, 0, 399, 0, 400) for n in range(400)
    ]
    assert recorded_depths[-1] == default_depths

    link_documents(
        frame(
            (n, " ".join(words[:100] + random_words(80, 100 + n))) for n in range(1500)
        )
    )
    assert max(recorded_depths[-1]) > max(default_depths)


def test_connected_components_of_shuffled_path_and_star_graphs(frame):
    path = random.Random(6).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]
    assert (
        collect_sorted(connected_components(frame(edges, "a long, b long"))) == expected
    )
