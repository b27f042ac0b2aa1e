import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from perdure.llm.batches import lengths_to_offsets
from perdure.llm.gru import EOS_SYMBOL, Architecture, GRUNetwork
from perdure.llm.lm_scoring import score_documents
from perdure.llm.queries import language_model_report
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_multiset,
    create_corpus_df,
    lowercase_ascii,
    generate_text,
    split_words,
)

pytestmark = pytest.mark.independent

SMALL_ARCHITECTURE = Architecture(
    classes=3, members=4, embedding=3, hidden=5, singles=2
)


def create_random_network():
    num_parameters = len(
        GRUNetwork.from_unigrams(
            SMALL_ARCHITECTURE, np.ones(SMALL_ARCHITECTURE.symbols), 0
        ).vector
    )
    return GRUNetwork(
        SMALL_ARCHITECTURE, np.random.default_rng(0).normal(0, 0.5, num_parameters)
    )


def reference_log_probability(network, symbols):
    """Compute a sequence's log probability one symbol at a time, without windowing or batching."""
    weights = SMALL_ARCHITECTURE.views(network.vector)
    state = np.zeros(SMALL_ARCHITECTURE.hidden)
    log_prob = 0.0
    for previous, symbol in zip([EOS_SYMBOL, *symbols], symbols):
        input_vector = np.append(weights.embedding[:, previous], 1)
        reset, update = np.split(
            1 / (1 + np.exp(-2 * weights.to_gates @ np.append(state, input_vector))), 2
        )
        state = (1 - update) * state + update * np.tanh(
            weights.to_candidate @ np.append(input_vector, reset * state)
        )
        class_index, member_index = divmod(
            symbol - SMALL_ARCHITECTURE.singles, SMALL_ARCHITECTURE.members
        )
        softmax_levels = [
            (weights.to_class.T, SMALL_ARCHITECTURE.singles + class_index),
            (weights.to_member[class_index], member_index),
        ]
        for matrix, target in (
            softmax_levels if class_index >= 0 else [(weights.to_class.T, symbol)]
        ):
            logits = np.append(state, 1) @ matrix
            log_prob += logits[target] - np.log(np.exp(logits).sum())
    return log_prob


def test_windowed_and_batched_log_probabilities_match_reference():
    network = create_random_network()
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, SMALL_ARCHITECTURE.symbols, length), EOS_SYMBOL]
        for length in [0, 5_000, *rng.integers(0, 20, 600)]
    ]
    actual = network.log_probabilities(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts]
    )


def test_backpropagation_matches_finite_differences():
    network = create_random_network()
    streams = [[[3, 7, EOS_SYMBOL], [11, 3, 1, 2]], [[5, 5, 9, 1, 4, 8, 10]]]
    targets = np.array([np.concatenate(stream) for stream in streams]).T
    inputs = np.vstack([[EOS_SYMBOL, EOS_SYMBOL], targets[:-1]])
    gradient, _ = network.gradient(
        inputs, targets, np.zeros((SMALL_ARCHITECTURE.hidden, 2))
    )

    def compute_loss(delta):
        perturbed_network = GRUNetwork(SMALL_ARCHITECTURE, network.vector + delta)
        return -sum(
            reference_log_probability(perturbed_network, text)
            for stream in streams
            for text in stream
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_base_scores_match_unigram_reference_including_words_resolved_by_join(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, generate_text(n, 80).title() + " " + "long" * 50)
            for n in range(40)
        ),
    ]
    is_held_out = {row[0]: row[0] is None or row[0] % 3 == 0 for row in rows}
    counts = Counter(
        token
        for row in rows
        if not is_held_out[row[0]]
        for token in [*split_words(lowercase_ascii(row[1])), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_counts = [
            counts[token] for token in [*split_words(lowercase_ascii(text)), None]
        ]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected[
            doc_id,
            is_held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(base_score, 4),
        ] += 1
    actual = score_documents(
        create_corpus_df(spark, rows),
        col("doc_id") % 3 == 0,
        shared_words=50,
        shard_tokens=1 << 15,
    )
    actual = actual.collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in actual) == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_network_learns_word_order_that_unigram_baseline_ignores(spark):
    rng = random.Random(4)
    texts = [
        [f"w{(start + k) % 30}" for k in range(150)]
        for start in rng.choices(range(30), k=300)
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (-1, " ".join(texts[0])),
        (-2, " ".join(rng.sample(texts[0], 150))),
    ]
    scored_df = score_documents(
        create_corpus_df(spark, rows),
        col("doc_id") < 0,
        architecture=Architecture(6, 6, singles=4),
    )
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 3 and shuffled.perplexity > 30


def test_out_of_vocabulary_words_are_distinguished_by_hash(spark):
    rng = random.Random(5)
    texts = [
        [f"w{(start + k) % 30}" for k in range(150)]
        for start in rng.choices(range(30), k=300)
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (-1, " ".join(texts[0])),
        (-2, " ".join(rng.sample(texts[0], 150))),
    ]
    scored_df = score_documents(
        create_corpus_df(spark, rows), col("doc_id") < 0, shared_words=0
    )
    shuffled, ordered = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.perplexity < 3 and shuffled.perplexity > 30


def test_scores_are_independent_of_input_partitioning(spark):
    documents_df = create_corpus_df(
        spark, [(n, generate_text(n, 20 + n % 50)) for n in range(250)]
    )
    settings = {
        "architecture": Architecture(9, 8, singles=4),
        "shard_tokens": 2_200,
        "shared_words": 300,
    }
    baseline, *other_results = (
        collect_row_multiset(
            score_documents(
                documents_df.repartition(num_partitions),
                col("doc_id") % 10 == 0,
                **settings,
            ),
            "doc_id",
            "score",
        )
        for num_partitions in (1, 4, 32)
    )
    assert len(baseline) == 250 and other_results == [baseline, baseline]


def test_scores_are_zero_without_training_data(spark):
    actual = score_documents(
        create_corpus_df(spark, [(1, "some words"), (2, None)]), lit(True)
    ).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score, row.score) for row in actual
    ] == [(0, 0, 0, 0)] * 2


def test_network_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    held_out = (
        language_model_report(spark, str(data_root / "sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 50
    )
    assert (
        10
        ** -(sum(row.score for row in held_out) / sum(row.n_tokens for row in held_out))
        < 6_500
    )
