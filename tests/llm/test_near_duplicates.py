"""Test the chosen-path similarity join against brute-force pairwise document comparison."""

import random

import numpy as np
import pytest

from pairmill.llm import minhash, near_duplicates
from pairmill.llm.components import connected_components
from pairmill.llm.near_duplicates import JoinSettings, drop_near_duplicates, find_groups
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_documents,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.results import create_df, collect_sorted_rows


def numbered(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_handles_dirty_input(messy):
    assert collect_sorted_rows(find_groups(messy)) == brute_force.near_duplicate_groups(
        EDGE_CASE_TEXTS
    )


def test_handles_empty_input(no_documents):
    assert collect_sorted_rows(find_groups(no_documents)) == []


def test_keeps_one_document_per_group(messy):
    groups = brute_force.near_duplicate_groups(EDGE_CASE_TEXTS)
    expected = {
        doc_id: EDGE_CASE_TEXTS[doc_id] for doc_id, _, _, is_kept in groups if is_kept
    }
    assert_documents(drop_near_duplicates(messy), messy, expected)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for start in range(0, 200_000, 1_000):
        shared_shingles = 75 if start % 2_000 else 74
        texts += [
            numbered(start, start + 104),
            numbered(start, start + shared_shingles + 4),
        ]
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)))
    assert sum(not is_kept for *_, is_kept in expected) == 100
    assert (
        collect_sorted_rows(
            find_groups(create_documents_df(spark, dict(enumerate(texts))))
        )
        == expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_splitting_large_nodes_preserves_groups(spark):
    cluster = [
        replace_random_words(generate_text("crowd", 120), seed, 1 + seed % 5)
        for seed in range(120)
    ]
    chain = [numbered(10 * step, 10 * step + 100) for step in range(20)]
    texts = dict(enumerate(random.Random(1).sample(cluster + chain, 140)))
    groups_df = find_groups(
        create_documents_df(spark, texts), JoinSettings(leaf_size=4, max_depth=9)
    )
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(texts)


def test_large_cluster_is_connected_with_few_probe_rows(spark, monkeypatch):
    probe_counts = []
    original_meetings = near_duplicates._meetings

    def spy_meetings(*args):
        probe_counts.append((df := original_meetings(*args)).filter("visits").count())
        return df

    monkeypatch.setattr(near_duplicates, "_meetings", spy_meetings)
    texts = {
        seed: replace_random_words(generate_text("mass", 150), seed, 1)
        for seed in range(1_500)
    }
    assert set(
        collect_sorted_rows(
            find_groups(create_documents_df(spark, texts)), "component_id"
        )
    ) == {(0,)}
    assert probe_counts[0] < len(texts) / 10 and not any(probe_counts[1:])


def test_cluster_is_compared_with_non_members_once_across_trees(spark, monkeypatch):
    member_counts = []
    original_store = near_duplicates.store

    def spy_store(df, purpose):
        stored_df = original_store(df, purpose)
        if purpose == "sought-members":
            member_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(near_duplicates, "store", spy_store)
    cluster = [f"{numbered(0, 104)} own{n}" for n in range(400)]
    non_members = [
        f"{numbered(0, 104)} {numbered(n, n + 36)}" for n in range(1_000, 2_000, 100)
    ]
    texts = dict(enumerate(cluster + non_members))
    groups_df = find_groups(create_documents_df(spark, texts))
    assert collect_sorted_rows(groups_df) == brute_force.near_duplicate_groups(texts)
    assert len(member_counts) > 1 and max(member_counts) < 2 * len(texts)


def test_node_merging_preserves_pairs_and_skips_cheaper_nodes(spark):
    def get_candidate_pairs(rows):
        return {
            frozenset([doc_id, other_id])
            for node, doc_id, is_probe, _ in rows
            for other_node, other_id, *_ in rows
            if is_probe and node == other_node and doc_id != other_id
        }

    overlapping = [
        (node, n, n > 9, 0) for node in range(8) for n in range(16) if n % 8 != node
    ]
    disjoint = [(10 + n // 5, n, n % 5 == 4, 100) for n in range(100, 120)]
    schema = "node long, doc_id long, leads boolean, crowd long"
    merged = collect_sorted_rows(
        near_duplicates._merge_overlapping_nodes(
            create_df(spark, overlapping + disjoint, schema), 3
        )
    )
    assert get_candidate_pairs(overlapping + disjoint) <= get_candidate_pairs(merged)
    assert set(disjoint) <= set(merged) and len(merged) == len(disjoint) + 2 * 16


def test_tree_count_increases_with_recall_and_depth():
    assert JoinSettings(percent=100).trees == 1
    assert (
        JoinSettings(max_depth=3).trees
        < JoinSettings().trees
        < JoinSettings(recall=0.999).trees
    )


def test_meets_target_recall_when_trees_share_one_signature():
    settings = JoinSettings()
    similarities = (
        np.random.default_rng(0).binomial(minhash.SIGNATURE_LENGTH, 0.75, 1_000_000)
        / minhash.SIGNATURE_LENGTH
    )
    collision_prob = np.ones_like(similarities)
    for _ in range(settings.max_depth):
        # Two thirds of the nodes sample one token; the rest sample two.
        miss_prob = 1 - similarities * collision_prob
        collision_prob = 1 - (2 * miss_prob + miss_prob**2) / 3
    assert 1 - np.mean((1 - collision_prob) ** settings.trees) >= settings.recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        assert JoinSettings(percent=1).trees


def test_connected_components_of_paths_stars_and_loops(spark):
    path = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, n) for n in range(-5, 20)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    expected = brute_force.components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, edges, "doc_id long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
