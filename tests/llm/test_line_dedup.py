import random
from collections import Counter, defaultdict

import pytest

from perdure.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import collect_row_multiset, create_corpus_df, lowercase_ascii

pytestmark = pytest.mark.independent

ROWS = [
    (1, "Shared footer\nonly here, twice\nonly here, twice\nshared FOOTER\nnine long"),
    (2, "\tshared footer \r\n\nnine long\nÉté à Paris !\n"),
    (3, "shared footer"),
    (4, "été à Paris !\nin two documents"),
    (5, "in two documents\nin a repeated row"),
    (5, "in two documents\nin a repeated row"),
    (6, None),
    (None, "shared footer\nwithout an id"),
]


def test_keeps_duplicate_lines_only_in_first_document(spark):
    documents_df = create_corpus_df(spark, ROWS)
    cleaned_df = drop_repeated_lines(documents_df)
    assert set(cleaned_df.columns) == set(documents_df.columns)
    assert collect_row_multiset(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped", "row_key"
    ) == Counter(
        (*row, "extra")
        for row in [
            (*ROWS[0], 5, 0),
            (2, "\nnine long\nÉté à Paris !\n", 5, 1),
            (3, "", 1, 1),
            (*ROWS[3], 2, 0),
            (5, "in a repeated row", 2, 1),
            (5, "in a repeated row", 2, 1),
            (6, "", 1, 0),
            (None, "without an id", 2, 1),
        ]
    )


def test_line_dedup_matches_reference_on_random_texts(spark):
    rng = random.Random(2)
    fragments = [
        "word ",
        "Word ",
        "éé",
        "ÉÉ",
        "😀😀😀",
        " ",
        "\t",
        "\r",
        "\xa0",
        "\n",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, [6, 6, *[1] * 9], k=rng.randrange(60)))
        for _ in range(300)
    ]
    keyed_lines = [
        [(line, lowercase_ascii(line.strip(" \t\r"))) for line in text.split("\n")]
        for text in texts
    ]
    doc_ids_by_key = defaultdict(list)
    for doc_id, lines in enumerate(keyed_lines):
        for _, key in lines:
            doc_ids_by_key[key].append(doc_id)
    retained_lines = [
        [
            line
            for line, key in lines
            if len(key) < 10 or doc_ids_by_key[key][0] == doc_id
        ]
        for doc_id, lines in enumerate(keyed_lines)
    ]
    expected = Counter(
        (doc_id, "\n".join(doc_lines), len(keyed_lines[doc_id]) - len(doc_lines))
        for doc_id, doc_lines in enumerate(retained_lines)
    )
    assert (
        collect_row_multiset(
            drop_repeated_lines(create_corpus_df(spark, enumerate(texts))),
            "doc_id",
            "text",
            "n_dropped",
        )
        == expected
    )
    assert sum(n_dropped for _, _, n_dropped in expected) > 50


def test_thresholds_are_configurable(spark):
    cleaned_df = drop_repeated_lines(
        create_corpus_df(spark, ROWS), min_length=1, min_documents=3
    )
    assert collect_row_multiset(
        cleaned_df.filter("n_dropped > 0"), "doc_id"
    ) == Counter([(2,), (3,), (None,)])


def test_drops_many_lines_from_a_single_document(spark):
    lines = [f"line number {n}" for n in range(100_000)]
    cleaned_df = drop_repeated_lines(
        create_corpus_df(spark, [(1, "\n".join(lines[::2])), (2, "\n".join(lines))])
    )
    assert cleaned_df.filter("doc_id = 2").first().text == "\n".join(lines[1::2])
