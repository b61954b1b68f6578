"""Test SimHash fingerprints, the trie join and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from seriesmill.llm import jobs
from seriesmill.llm.components import connected_components
from seriesmill.llm.hamming_trie import link_fingerprints
from seriesmill.llm.simhash import group_near_duplicates
from tests.llm.support import (
    DOCS_WITH_IDS,
    documents,
    generate_text,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    ids = np.array(list(fingerprints))
    keys = np.array(list(fingerprints.values()), np.uint64)
    near_pairs = np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= max_distance)
    return reference_connected_components(fingerprints, ids[near_pairs].tolist())


def clustered_fingerprints(count, max_flips):
    """Generate fingerprints by chaining random bit flips, with many pairs just beyond the link threshold."""
    rng = random.Random(count)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))
        )
    return dict(enumerate(rng.sample(sorted(set(keys)), len(set(keys)))))


def collect_links(spark, fingerprints, *args):
    signed = [(node, key - (key >> 63 << 64)) for node, key in fingerprints.items()]
    return link_fingerprints(
        spark.createDataFrame(signed, "node long, fingerprint long"), *args
    ).collect()


def test_sample_near_duplicates_match_brute_force(spark, tables, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{key:016x}", components[doc_id])
        for doc_id, key in fingerprints.items()
    ]
    assert sorted(jobs.near_copies(spark, tables).collect()) == expected


def test_groups_near_duplicates_transitively(spark):
    words = generate_text(0, 3000).split()
    rows = [
        (start, " ".join(words[start : start + 2000])) for start in range(0, 400, 4)
    ]
    groups = group_near_duplicates(
        documents(spark, [*rows, (999, generate_text(1, 2000))])
    ).collect()
    keys = {row.doc_id: row.fingerprint % 2**64 for row in groups}
    assert {row.doc_id: row.component_id for row in groups} == dict.fromkeys(
        dict(rows), 0
    ) | {999: 999}
    assert (keys[0] ^ keys[396]).bit_count() > 3


def test_edge_case_rows_match_brute_force(awkward, nothing):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in DOCS_WITH_IDS
    }
    components = reference_components(fingerprints)
    actual = sorted(
        (doc_id, key % 2**64, group)
        for doc_id, key, group in group_near_duplicates(awkward).collect()
    )
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id])
        for doc_id, _ in DOCS_WITH_IDS
    ]
    assert [components[doc_id] for doc_id in (7, 4, 6, 2)] == [-3, -3, 1, 1]
    assert group_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize(
    ("max_distance", "pair_rows"),
    [(3, 10_000), (3, 24), (6, 10_000), (1, 10_000), (0, 2)],
)
def test_trie_join_components_match_brute_force(spark, max_distance, pair_rows):
    fingerprints = clustered_fingerprints(1500, max_distance + 1)
    links = collect_links(spark, fingerprints, max_distance, pair_rows)
    assert reference_connected_components(fingerprints, links) == reference_components(
        fingerprints, max_distance
    )


def test_dense_cluster_produces_few_links_per_node(spark):
    fingerprints = {node: node << 20 for node in range(2048)}
    links = collect_links(spark, fingerprints, 3)
    assert set(reference_connected_components(fingerprints, links).values()) == {
        0
    } and len(links) < 4 * len(fingerprints)


def test_connected_components_on_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    links = [*zip(path, path[1:]), *((50, leaf) for leaf in range(-5, 40)), (70, 70)]
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    actual = connected_components(
        spark.createDataFrame(links, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
