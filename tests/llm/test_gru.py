import numpy as np
import pytest

from perdure.llm.batches import lengths_to_offsets
from perdure.llm.gru import EOS_SYMBOL
from tests.llm.test_lm_scoring import (
    SMALL_ARCHITECTURE,
    create_random_network,
    reference_log_probability,
)


def test_variable_length_texts_share_a_single_sort_by_class(monkeypatch):
    network = create_random_network()
    sort_sizes = []
    original_argsort = np.argsort
    texts = [
        [*[SMALL_ARCHITECTURE.symbols - 1] * length, EOS_SYMBOL]
        for length in range(100)
    ]
    monkeypatch.setattr(
        np,
        "argsort",
        lambda keys, **kwargs: sort_sizes.append(len(keys))
        or original_argsort(keys, **kwargs),
    )
    actual = network.log_probabilities(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts]
    )
    assert sort_sizes[1:] == [sum(map(len, texts))]
