import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from perdure.llm.components import connected_components
from perdure.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    lowercase_ascii,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.independent

ALL_BITS = 2**64 - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    tokens = split_words(lowercase_ascii(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_with_and_without_fixed_bits(distance):
    for fixed_mask in (0, build_covering_masks(distance)[-1]):
        masks, free_bits = build_covering_masks(distance, fixed_mask), [
            bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert len(masks) == 2 ** (distance + 1) - 1
        for differing_bits in combinations(free_bits, distance):
            assert any(
                not any(mask >> bit & 1 for bit in differing_bits) for mask in masks
            )


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 512), (2, 8), (3, 64)])
def test_edges_produce_same_components_as_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        to_signed_int64(
            c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
        for c in centres * 150
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, max_bucket).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(800, 830)),
        (800, 900),
        (77, 77),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    expected_roots = dict.fromkeys(chain, -20) | dict.fromkeys(
        [*range(800, 830), 900], 800
    )
    assert collect_row_multiset(components_df, "node", "root") == Counter(
        expected_roots.items()
    )


def test_components_match_brute_force_and_dedup_keeps_one_document_per_component(spark):
    base_words = split_words(generate_text(1, 900))
    edited_rows = [
        (100 + n, " ".join([*base_words[: 40 * n], "edit", *base_words[40 * n + 1 :]]))
        for n in range(20)
    ]
    rows = [
        *(row[:2] for row in EDGE_CASE_ROWS),
        *edited_rows,
        *((200 + n, generate_text(n + 2, 50)) for n in range(10)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_component_id(fingerprint):
        return min(
            (
                i
                for (i, _), fp in zip(rows, fingerprints)
                if fp in components[fingerprint] and i is not None
            ),
            default=None,
        )

    documents_df = create_corpus_df(spark, rows)
    expected = Counter(
        (doc_id, fp, get_component_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )
    assert (
        collect_row_multiset(
            find_near_duplicates(documents_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_row_multiset(deduped_df, "doc_id", "text") == Counter(
        {row for row, fp in zip(rows, fingerprints) if row[0] == get_component_id(fp)}
    )
