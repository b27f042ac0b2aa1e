"""All abusive text in this module is synthetic test data."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from perdure.llm.documents import read_table
from perdure.llm.logistic import NUM_FEATURES
from perdure.llm.toxicity import (
    ToxicityChain,
    extract_features,
    fit_toxicity_chain,
    score_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    generate_text,
)

pytestmark = pytest.mark.independent


def test_chain_learns_categories_and_uses_them_as_downstream_features(spark):
    rng = random.Random(6)
    flags = [(rng.random() < 0.15, rng.random() < 0.15) for _ in range(600)]
    rows = [
        (n, generate_text(n, 40) + " Grumbler!" * rude + " (zap) you" * threat)
        for n, (rude, threat) in enumerate(flags)
    ]
    train_flags = enumerate(flags[:400])
    labels = [
        {"doc_id": n, "rude": int(a), "threat": int(b), "toxic": int(a or b)}
        for n, (a, b) in train_flags
    ]
    labels += [
        labels[0],
        {"doc_id": None, "toxic": 1},
        {"doc_id": 10**6, "toxic": 1},
        {"doc_id": 500},
    ]
    labels_df = spark.createDataFrame(pa.Table.from_pylist(labels))
    chain = fit_toxicity_chain(
        create_corpus_df(spark, rows),
        labels_df,
        ["rude", "threat", "toxic"],
        max_training_rows=350,
    )
    assert (chain.weights["toxic"][-2:] > 0).all()

    rows += [(600, LONG_TEXT + " zap you" * 30)]
    scored_rows = (
        score_toxicity(create_corpus_df(spark, rows), chain).orderBy("doc_id").collect()
    )
    assert [(row.p_rude > 0.5, row.p_threat > 0.5) for row in scored_rows] == [
        *flags,
        (False, True),
    ]
    assert [row.toxic for row in scored_rows] == [*map(any, flags), True]
    assert collect_row_multiset(
        score_toxicity(create_corpus_df(spark, EDGE_CASE_ROWS), chain), "toxic"
    ) == {(False,): len(EDGE_CASE_ROWS)}


def test_downstream_model_uses_upstream_probability():
    first_weights = np.append(np.zeros(NUM_FEATURES), [-5, 0])
    second_weights = np.append(np.zeros(NUM_FEATURES), [5, 0, -10])
    first_weights[extract_features(pa.array(["zap"])).columns] = 20
    probs = ToxicityChain(
        {"first": first_weights, "second": second_weights}
    ).probabilities(pa.array(["Zap!", "calm"]))
    assert list(probs["first"] > 0.5) == [True, False] and list(
        probs["second"] > 0.5
    ) == [False, True]


def test_score_equal_to_threshold_is_not_toxic(spark):
    scored_df = score_toxicity(
        create_corpus_df(spark, [(1, "some words")]),
        ToxicityChain({"toxic": np.zeros(NUM_FEATURES + 2)}),
    )
    assert collect_row_multiset(scored_df, "toxic", "score") == {(False, 0.5): 1}


def test_out_of_fold_probabilities_do_not_leak_labels(spark):
    # Only texts with the same fold and label share terms, so an upstream model can predict a label only through leakage.
    def make_text(n, variant):
        return " ".join(f"t{n % 40}x{k}" for k in range(30)) + f" {n}v{variant}"

    candidates = (
        (n, (make_text(n, variant) for variant in range(99))) for n in range(200)
    )
    rows = [
        (
            n,
            next(
                text
                for text in texts
                if xxhash.xxh64_intdigest(text, 42) % 4 == n % 8 // 2
            ),
        )
        for n, texts in candidates
    ]
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "id % 2 AS first", "id % 2 AS second"
    )
    chain = fit_toxicity_chain(
        create_corpus_df(spark, rows), labels_df, ["first", "second"]
    )
    assert all(
        (row.p_first > 0.5) == row.doc_id % 2
        for row in score_toxicity(create_corpus_df(spark, rows), chain).collect()
    )
    assert chain.weights["second"][-1] < 0.05


def reference_logistic_regression(
    term_features, dense_features, dense_scales, labels, train_mask
):
    """Fit MAP weights on the `train_mask` rows with Newton's method and return probabilities for all rows."""
    has_term = term_features[train_mask] > 0
    y_train = labels[train_mask]
    scaled_neg_counts = (1 - y_train) @ has_term * y_train.sum() / (1 - y_train).sum()
    sq_log_ratios = np.log((y_train @ has_term + 2) / (scaled_neg_counts + 2)) ** 2
    design_matrix = np.hstack(
        [
            term_features
            * np.where(sq_log_ratios > 4 / (y_train @ has_term + 2), sq_log_ratios, 0),
            dense_features * dense_scales,
        ]
    )
    weights = np.zeros(design_matrix.shape[1])
    x_train = design_matrix[train_mask]
    for _ in range(25):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, x_train.T @ (probs - y_train) + weights)
    return 1 / (1 + np.exp(-design_matrix @ weights))


def test_chain_matches_dense_reference(spark):
    rng = random.Random(7)
    flags = np.array([[rng.random() < 0.25 for _ in range(3)] for _ in range(200)])
    neutral_texts = (
        " ".join(f"w{rng.randrange(150)}" for _ in range(rng.randrange(10, 60)))
        for _ in flags
    )
    texts = [
        text + " Grumbler!" * int(a) + " (zap)" * int(b or c)
        for text, (a, b, c) in zip(neutral_texts, flags)
    ]
    labels = np.column_stack([flags[:, :2], flags[:, :2].any(axis=1)]).astype(int).T
    labels_df = spark.createDataFrame(
        pa.table(
            [np.arange(150), *labels[:, :150]], ["doc_id", "rude", "threat", "toxic"]
        )
    )
    documents_df = create_corpus_df(spark, enumerate(texts))
    scored_df = score_toxicity(
        documents_df,
        fit_toxicity_chain(documents_df, labels_df, labels_df.columns[1:], folds=2),
    )

    # Stack the labelled texts (for training) on top of all texts (for scoring).
    texts, labels = texts[:150] + texts, np.hstack([labels[:, :150], labels])
    counters = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    term_counts = np.array(
        [
            [counter[term] for term in sorted(set().union(*counters))]
            for counter in counters
        ]
    )
    doc_lengths = term_counts.sum(axis=1, keepdims=True)
    is_labelled = np.arange(350) < 150
    term_features, dense_features = np.log1p(term_counts) + np.log1p(
        term_counts * 300 / doc_lengths
    ), np.hstack([doc_lengths**0, np.log(0.5 + doc_lengths / 600)])
    fold_ids = np.array([xxhash.xxh64_intdigest(text, 42) % 2 for text in texts])
    expected = []
    for target in labels:
        dense_scales = [3, *[1] * (dense_features.shape[1] - 1)]
        *fold_probs, full_probs = (
            reference_logistic_regression(
                term_features,
                dense_features,
                dense_scales,
                target,
                is_labelled & (fold_ids != k),
            )
            for k in range(3)
        )
        dense_features = np.column_stack(
            [
                dense_features,
                np.where(is_labelled, np.choose(fold_ids, fold_probs), full_probs),
            ]
        )
        expected.append(full_probs[150:])
    actual = scored_df.orderBy("doc_id").select("p_rude", "p_threat", "score").collect()
    assert np.array(actual).T == pytest.approx(np.array(expected), abs=0.01)


def test_kinds_cluster_by_abuse_type_not_language(spark):
    rng = random.Random(8)
    abuse_phrases = ["", "", " grumbler grouch", " zap thump"]
    cases = [(rng.choice(["en", "de"]), rng.choice(abuse_phrases)) for _ in range(300)]
    # Toxic texts in each language also share words that never appear in the other language.
    slang = {lang: f" {lang}1 {lang}2 {lang}3" for lang in ("en", "de")}
    rows = [
        (n, generate_text(n, 40, lang) + phrase + slang[lang] * bool(phrase), lang)
        for n, (lang, phrase) in enumerate(cases)
    ]
    labels_df = spark.createDataFrame(
        pa.table(
            {"doc_id": range(300), "toxic": [int(bool(phrase)) for _, phrase in cases]}
        )
    )
    chain = fit_toxicity_chain(
        create_corpus_df(spark, rows), labels_df, kinds=2, folds=2
    )
    scored_rows = (
        score_toxicity(create_corpus_df(spark, rows), chain).orderBy("doc_id").collect()
    )
    assignments = {
        (phrase, row.p_kind_1 > 0.5, row.p_kind_2 > 0.5)
        for (_, phrase), row in zip(cases, scored_rows)
    }
    assert sorted(kinds for _, *kinds in assignments) == [
        [False, False],
        [False, True],
        [True, False],
    ]


def test_accuracy_on_held_out_labels(spark, data_root):
    documents_df, labels_df = (
        read_table(spark, data_root / "sf0.1", table)
        for table in ("documents", "labels")
    )
    chain = fit_toxicity_chain(
        documents_df, labels_df.filter("doc_id % 4 > 0"), kinds=3
    )
    # Exclude low-quality documents, which have often lost the words their label was based on.
    held_out_df = labels_df.filter("doc_id % 4 = 0 AND quality = 1").withColumnRenamed(
        "toxic", "label"
    )
    confusion_matrix = collect_row_multiset(
        score_toxicity(documents_df, chain).join(held_out_df, "doc_id"),
        "label",
        "toxic",
    )
    assert (
        confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 200 * confusion_matrix[0, True]
    )
