"""Test the CRF tagger that complements regex-based secret detection. All credentials are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import generate_text, with_edge_case_texts
from viewloom.llm.kernels.crf import OUTSIDE, TAGS, ChainModel, TaggedSequences
from viewloom.llm.kernels.token_features import TokenBatch

HEX = "0123456789abcdef" * 2
EDGE_CASE_TEXTS = [
    f'é🙂 Token = "{HEX}" and {HEX[:31]} and x{HEX}0g',
    "token=secret: abcdefghij PASSWD'  :  'a+b/c_d.e=f-g' apikey=1234567 API_KEY=12345678",
    "paſſword=12345678 toKen=12345678 password\t=12345678 secret=K12345678",
    f"AKIA{'A' * 11} AKIAAKIA{'7' * 8}x akia{'A' * 16} secret=AKIA{'B' * 16}",
    f"{generate_text(1, 60_000)} password: at-the-very-end",
]


def reference_spans(text: str | None) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def path_score(model: ChainModel, emissions: np.ndarray, tags) -> float:
    transition_score = sum(
        model.transitions[tag_pair] for tag_pair in pairwise([OUTSIDE, *tags, OUTSIDE])
    )
    return transition_score + sum(scores[tag] for scores, tag in zip(emissions, tags))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_tag_sequence(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 6, 7, 13])
    model = ChainModel(np.empty(0), rng.normal(0, 2, (3, 3)))
    emissions = rng.normal(0, 4, (13, 3)) + [seed % 4 * 3, 0, 0]
    expected = []
    for sequence in np.split(emissions, offsets[1:-1]):
        expected += max(
            product(TAGS, repeat=len(sequence)),
            key=lambda tags: path_score(model, sequence, tags),
        )
    assert model.decode(emissions, offsets).tolist() == expected


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 5, 5, 8])
    model = ChainModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    examples = TaggedSequences(
        rng.permutation(16).reshape(2, 8) % 4, rng.integers(3, size=8), offsets
    )

    def log_likelihood() -> float:
        emissions = model.emissions(examples.features)
        total = 0.0
        for span in map(slice, offsets, offsets[1:]):
            tag_sequences = product(TAGS, repeat=span.stop - span.start)
            total += path_score(model, emissions[span], examples.tags[span])
            total -= np.logaddexp.reduce(
                [path_score(model, emissions[span], tags) for tags in tag_sequences]
            )
        return total

    baseline = log_likelihood()
    for params, gradient in zip(
        (model.weights, model.transitions), model.gradient(examples)[1:]
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_features_are_independent_of_batching():
    texts = [
        text or ""
        for text in [
            *with_edge_case_texts({}).values(),
            "=",
            *EDGE_CASE_TEXTS[:4],
            "a",
            "\n",
            ". .",
        ]
    ]
    per_text_features = [
        np.array(list(TokenBatch(pa.array([text])).features())) for text in texts
    ]
    assert (
        np.array(list(TokenBatch(pa.array(texts)).features()))
        == np.hstack(per_text_features)
    ).all()
