"""Test SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups against brute force."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from matchflow.llm.bit_slices import find_close_pairs
from matchflow.llm.queries import near_duplicate_groups
from matchflow.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from matchflow.session import using_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def generate_clustered_fingerprints(rng, centres, each, flips):
    fingerprints = set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(centres))]:
        flippable_bits = rng.sample(range(64), 14)
        for _ in range(each):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(flippable_bits, rng.randint(0, flips))
                )
            )
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_distances_match_popcount(radius):
    fingerprints = (
        generate_clustered_fingerprints(
            TextGenerator(radius), centres=2, each=90, flips=6
        )
        * 2
    )
    stops = np.minimum(
        (np.arange(len(fingerprints)) // 450 + 1) * 450, len(fingerprints)
    )
    close_pairs = [
        pair
        for batch in find_close_pairs(np.array(fingerprints, np.uint64), stops, radius)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(close_pairs) == [
        (i, j)
        for i, j in pairs
        if j < stops[i] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert close_pairs


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(
            generate_clustered_fingerprints(
                TextGenerator(5), centres=3, each=120, flips=7
            ),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        edges = find_near_duplicate_edges(
            create_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
            2,
            max_bucket=12,
        ).collect()
    all_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 2
    ]
    assert groups(fingerprints, edges) == groups(fingerprints, all_edges)


@pytest.mark.usefixtures("spread_out")
def test_report_matches_brute_force(spark, tmp_path):
    generator, texts = TextGenerator(3), [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  WORDS",
        "a b c d",
    ]
    for length in (100, 400, 900):
        words = generator.words(length)
        for _ in range(25):
            words[generator.randrange(length)] = generator.words(1)[0]
            texts.append(" ".join(words))
    texts += [" ".join(generator.words(40_000))] * 2
    generator.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    ]
    component_ids = groups(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in component_ids.items()
    ), "no chain to follow"
    assert_same_rows(
        near_duplicate_groups(spark, write_corpus(tmp_path, texts)),
        [
            dict(
                doc_id=doc_id,
                fingerprint=f"{fingerprints[doc_id]:016x}",
                component_id=root,
            )
            for doc_id, root in component_ids.items()
        ],
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third, fourth = (TextGenerator(seed).line(40) for seed in range(4))
    rows = [
        (None, first),
        (9, first),
        *[(5, first), (None, third)] * 2,
        (5, second),
        (None, fourth),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", [*rows, (7, None), (8, "")])
    )
    expected = [(5, first), (5, second), (None, third), (None, fourth), (7, None)]
    assert_same_rows(
        deduplicated_df, [dict(doc_id=doc_id, text=text) for doc_id, text in expected]
    )
