"""Test the GRU against its equations, gradients against finite differences, scores against counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from martwright.llm import gru
from martwright.llm.gru import END, Layout, Network
from martwright.llm.language_model import LanguageModel, TrainingConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    reference_words,
)

LAYOUT = Layout(hidden=3, class_bounds=np.array([0, 2, 3, 7]))


@pytest.fixture
def network():
    return Network(
        LAYOUT, np.random.default_rng(0).normal(size=len(Network(LAYOUT).weights))
    )


def score_sequentially(network: Network, symbols: list[int]) -> float:
    state = np.zeros(3)
    log_likelihood = 0.0
    previous = END
    for symbol in symbols:
        input_proj = network.from_input @ np.append(network.embeddings[:, previous], 1)
        hidden_proj = network.from_state @ state
        reset, update = np.split(1 / (1 + np.exp((input_proj + hidden_proj)[:6])), 2)
        state = update * state + (1 - update) * np.tanh(
            input_proj[6:] + reset * hidden_proj[6:]
        )
        class_scores = np.exp(network.to_class @ np.append(state, 1))
        symbol_scores = np.exp(network.to_symbol @ np.append(state, 1))
        class_id = network.class_of[symbol]
        prob_in_class = (
            symbol_scores[symbol] / symbol_scores[network.class_of == class_id].sum()
        )
        log_likelihood = log_likelihood + math.log(
            class_scores[class_id] / class_scores.sum() * prob_in_class
        )
        previous = symbol
    return log_likelihood


@pytest.mark.parametrize("window", [1, 7, 4000])
def test_hidden_state_carries_across_windows_but_not_texts(
    network, monkeypatch, window
):
    monkeypatch.setattr(gru, "_POSITIONS_PER_WINDOW", window)
    rng = random.Random(window)
    texts = [[*rng.choices(range(1, 7), k=length), END] for length in (3, 0, 40, 3, 12)]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [score_sequentially(network, text) for text in texts]
    )


def test_window_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (*rng.integers(0, 7, (2, 6, 4)), rng.normal(size=(3, 4)))
    _, gradient, _ = network.backpropagate(*window)
    numerical_gradient = []
    for step in np.eye(len(gradient)) * 1e-6:
        result_plus = Network(LAYOUT, network.weights + step).backpropagate(*window)
        result_minus = Network(LAYOUT, network.weights - step).backpropagate(*window)
        numerical_gradient.append((result_plus[0] - result_minus[0]) / 2e-6)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_model_learns_word_order_that_unigram_baseline_misses(spark):
    rng = random.Random(0)

    def generate_bracket_text(matching: bool) -> str:
        open_tags = rng.choices("abcd", k=20)
        close_tags = open_tags if matching else rng.sample(open_tags, len(open_tags))
        return " ".join(
            f"<{left} filler {right}>" for left, right in zip(open_tags, close_tags)
        )

    model = LanguageModel.fit(
        documents(spark, [(n, generate_bracket_text(True)) for n in range(1500)])
    )
    scored = index_by_doc_id(
        model.score(
            documents(
                spark,
                [(0, generate_bracket_text(True)), (1, generate_bracket_text(False))],
            )
        )
    )
    # One token in three is drawn uniformly from four options, giving a perplexity of about 1.6.
    assert scored[0].perplexity < 2 and scored[0].score > scored[0].base_score + 25
    assert scored[1].score < scored[0].score - 15


def test_edge_case_counts_are_exact_with_broadcast_or_joined_vocabulary(odd_docs):
    tokens_by_doc = {
        doc_id: [*reference_words(text), None]
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id != 6
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    scores = []
    for broadcast_limit in (10**6, 1):
        config = TrainingConfig(
            words=0, syncs=1, learning_rate=0, max_shared_words=broadcast_limit
        )
        model = LanguageModel.fit(odd_docs.filter("doc_id != 6"), config)
        scored = index_by_doc_id(model.score(odd_docs))
        assert scored.keys() == tokens_by_doc.keys() and model.tokens == counts.total()
        for doc_id, tokens in tokens_by_doc.items():
            base_score = sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            )
            num_known = sum(token in counts for token in tokens)
            assert scored[doc_id][1:4] == (
                len(tokens),
                num_known,
                pytest.approx(base_score),
            )
            # The untrained model matches the baseline except for one unknown word per suffix class.
            assert scored[doc_id].score == pytest.approx(
                base_score, abs=len(tokens) * 1e-3
            )
        scores.append([scored[doc_id].score for doc_id in tokens_by_doc])
    assert scores[0] == pytest.approx(scores[1])


def test_model_fit_on_empty_table_can_score(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs, TrainingConfig(syncs=1))
    scored = index_by_doc_id(model.score(odd_docs.filter("doc_id < 8"))).values()
    assert all(row.n_known == 0 and -math.inf < row.score < 0 for row in scored)
    assert model.score(no_docs).collect() == []
