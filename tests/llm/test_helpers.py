import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from perdure.llm.batches import (
    WordCache,
    EncodedWords,
    factorize_keys,
    encode_varints,
    slice_batches,
    sort_with_indices,
    decode_varints,
)
from perdure.llm.counting import filter_most_frequent, count_words
from perdure.llm.documents import join_annotations, row_key
from perdure.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    split_words,
)

pytestmark = pytest.mark.independent


def test_sliced_batches_preserve_rows_and_match_reference_tokenization():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab é\t\n\x0b\x1c\x85\xa0", k=rng.randrange(12)))
        for _ in range(500)
    ]
    batches = list(slice_batches([pa.record_batch({"text": texts})], "text", size=100))
    actual = [
        encoded.distinct.take(encoded.codes[start:end]).to_pylist()
        for encoded in (EncodedWords.split(batch["text"]) for batch in batches)
        for start, end in zip(encoded.offsets, encoded.offsets[1:])
    ]
    assert len(batches) > 20 and actual == list(map(split_words, texts))


@pytest.mark.parametrize(
    ("size", "shift"), [(0, 60), (1, 60), (5_000, 60), (5_000, 30), (5_000, 5)]
)
def test_sorts_and_factorizes_keys_differing_only_in_low_bits(size, shift):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 16, size, np.uint64) << shift | rng.integers(
        0, 16, size, np.uint64
    )
    _, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    assert list(map(list, sort_with_indices(keys))) == [
        sorted(keys),
        list(np.argsort(keys, kind="stable")),
    ]
    assert list(map(list, factorize_keys(keys))) == [
        list(first_indices),
        list(inverse_indices),
    ]


@pytest.mark.parametrize(
    "numbers",
    [[], [0], [300, 5], [n + (1 << bits) for bits in range(63) for n in (-1, 0)]],
)
def test_varints_round_trip_and_use_one_byte_per_seven_bits(numbers):
    data, offsets = encode_varints(np.array(numbers, np.int64))
    assert list(decode_varints(data)) == numbers
    assert list(np.diff(offsets)) == [
        max(-(-number.bit_length() // 7), 1) for number in numbers
    ]


@pytest.mark.parametrize(
    ("capacity", "asked"), [(1_000, ["a", "bb", "ccc"]), (0, ["a", "bb", "bb", "ccc"])]
)
def test_word_cache_encodes_only_misses_and_returns_same_ids_when_full(capacity, asked):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] * len(word) for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    cache = WordCache(encode, capacity)
    actual = [
        cache.encode(EncodedWords.split(pa.array(texts))).to_pylist()
        for texts in (["a bb a", ""], ["bb ccc"])
    ]
    assert actual == [[[1, 2, 2, 1], []], [[2, 2, 3, 3, 3]]] and cache_misses == asked


def test_filter_most_frequent_respects_limit_without_splitting_ties(spark):
    counts_df = materialize(
        count_words(
            create_corpus_df(spark, [(1, "a a a b b"), (2, "c c d"), (3, None)])
        )
    )
    words_by_limit = {
        limit: "".join(
            sorted(row.word for row in filter_most_frequent(counts_df, limit).collect())
        )
        for limit in range(5)
    }
    assert words_by_limit == {0: "", 1: "a", 2: "a", 3: "abc", 4: "abcd"}


def test_join_annotations_matches_rows_and_shuffles_documents_once(spark):
    documents_df = materialize(create_corpus_df(spark, EDGE_CASE_ROWS))
    annotations_df = materialize(
        documents_df.select(row_key(), length("text").alias("score")).distinct()
    )
    annotated_df = join_annotations(
        documents_df, annotations_df.hint("merge"), once=True
    )
    expected = {
        (doc_id, None if text is None else len(text), "extra")
        for doc_id, text, _, _ in EDGE_CASE_ROWS
    }
    assert (
        annotated_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert collect_row_multiset(annotated_df, "doc_id", "score", "row_key") == Counter(
        expected
    )
