from random import Random

import pytest

from perdure.operators.batching import pack_batches, estimate_update_size
from tests.rows import create_df, update, values


def pack_sequentially(key, sizes, max_items, max_size):
    batches = []
    for seq, size in enumerate(sizes):
        if (
            not batches
            or len(batches[-1]) == max_items
            or sum(sizes[s] for s in batches[-1]) + size > max_size
        ):
            batches.append([])
        batches[-1].append(seq)
    return [
        (key, batch_no, seqs[0], seqs[-1], len(seqs), sum(sizes[s] for s in seqs))
        for batch_no, seqs in enumerate(batches, 1)
    ]


@pytest.mark.parametrize(("max_items", "max_size"), [(5, 20), (1, 20), (200, 900)])
def test_parallel_packing_matches_sequential_packing(
    spark, split_groups, max_items, max_size
):
    rng = Random(max_items)
    row_counts = {"hot": 700, None: 300, "small": 7, "single": 1}
    sizes_by_key = {
        key: rng.choices([0, 1, 4, 10, 20, 21], [3, 9, 9, 3, 1, 1], k=count)
        for key, count in row_counts.items()
    }
    df = create_df(
        "key string, seq int, size int",
        [
            (key, *row)
            for key, sizes in sizes_by_key.items()
            for row in enumerate(sizes)
        ],
    )
    expected = [
        batch
        for key, sizes in sizes_by_key.items()
        for batch in pack_sequentially(key, sizes, max_items, max_size)
    ]
    assert sorted(
        values(pack_batches(df, ["key"], max_items, max_size)), key=str
    ) == sorted(expected, key=str)


def test_update_size_counts_utf16_code_units(spark):
    updates_df = create_df(
        "operation_updates", [update(1, "START"), update(2, "START", payload="é😀")]
    )
    assert values(updates_df.select(estimate_update_size())) == [110, 113]
