import random
from collections import Counter

import pytest

from perdure.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    lowercase_ascii,
)

pytestmark = pytest.mark.independent

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows, key):
    expected = Counter()
    for doc_id, text in rows:
        group_ids = [
            other_id for other_id, other_text in rows if key(other_text) == key(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
    return expected


@pytest.mark.parametrize("ignore_case", [True, False])
def test_texts_with_shared_prefixes_match_brute_force(spark, ignore_case):
    rng = random.Random(1)
    # Radix digit boundaries fall after 2, 18 and 146 bytes, and can split a two-byte character.
    prefixes = ["", "x", "x" * 16, "x" * 17, "x" * 144, "x" * 145]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices("aAéÉ\0", k=rng.randrange(3)))
        for _ in range(400)
    ]
    rows = [(rng.randrange(150), text) for text in texts]
    result_df = find_exact_duplicates(
        create_corpus_df(spark, rows), ignore_case=ignore_case, first_digit_bytes=2
    )
    assert collect_row_multiset(result_df, *COLUMNS) == brute_force_dedup(
        rows, lowercase_ascii if ignore_case else str
    )


def test_handles_edge_cases_and_long_texts_differing_only_in_suffix(spark):
    rows = [row[:2] for row in EDGE_CASE_ROWS] + [
        (20, LONG_TEXT.upper()),
        (21, LONG_TEXT + "!"),
        (22, LONG_TEXT + "?"),
    ]
    assert collect_row_multiset(
        find_exact_duplicates(create_corpus_df(spark, rows)), *COLUMNS
    ) == brute_force_dedup(rows, lowercase_ascii)
