"""NumPy scoring and gradients for a hashed maximum-entropy language model (Mikolov et al., 2011) on a batch of text.

Each choice among the members of a word class is a softmax. Its logits are the members' log priors plus one weight per
feature, where a feature combines the class with the words at fixed offsets before the token. Features are hashed into
buckets, so each token touches only a few dozen weights regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scorewright.llm.arrays import RaggedArray, concat_ranges
from scorewright.llm.word_classes import WordClasses
from scorewright.llm.words import mix_hashes

# This batch size keeps the working arrays in CPU cache and bounds memory use on very long texts.
_TOKENS_PER_BATCH = 4096


class _TokenChoices(NamedTuple):
    """Softmax choices for a token batch: token index, target member, bucket per pattern, priors and probabilities."""

    tokens: np.ndarray
    chosen: tuple[np.ndarray, np.ndarray]
    buckets: np.ndarray
    shares: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    """A model with ``weights[pattern, bucket, member]``. With all-zero weights it reduces to the unigram distribution.

    A pattern lists the backward offsets of its context words: ``(1, 2)`` is a trigram and ``(2,)`` a one-word skip-gram.
    """

    classes: WordClasses
    patterns: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    def gains(self, texts: RaggedArray) -> np.ndarray:
        """Return the log10 likelihood ratio of the model over the unigram baseline for each text of hashed tokens."""
        text_indices = texts.owners()
        gains = np.zeros(len(texts.counts))
        for choices in self._choices(texts):
            ratios = (
                choices.chances[choices.chosen].astype(float)
                / choices.shares[choices.chosen]
            )
            np.add.at(gains, text_indices[choices.tokens], np.log10(ratios))
        return gains

    def add_gradient(self, texts: RaggedArray, sums: np.ndarray) -> None:
        """Accumulate the packed gradient into float32 ``sums``, shaped like the weights. See :func:`unpack_gradient`."""
        for choices in self._choices(texts):
            residuals = -choices.chances
            residuals[choices.chosen] += 1
            residuals[:, -1] = 1
            # Scatter-add is the most expensive step; viewing the floats as complex updates two members at once.
            for pattern_sums, buckets in zip(
                sums.view(np.complex64), choices.buckets, strict=True
            ):
                for member_sums, residual in zip(
                    pattern_sums.T, residuals.view(np.complex64).T, strict=True
                ):
                    np.add.at(member_sums, buckets, residual)

    def contexts(self, texts: RaggedArray) -> np.ndarray:
        """Return the context's hash bucket for each pattern and token, zero-padding before the start of the text.

        The feature for class ``n`` is offset from this bucket by ``n``.
        """
        words = texts.values.view(np.uint64)
        positions = concat_ranges(np.zeros_like(texts.counts), texts.counts)
        lagged_words = {
            lag: np.roll(words, lag) * (positions >= lag)
            for pattern in self.patterns
            for lag in pattern
        }
        hashes = np.zeros((len(self.patterns), len(words)), np.uint64)
        for row, pattern in zip(hashes, self.patterns, strict=True):
            for lag in pattern:
                row[:] = mix_hashes(row + lagged_words[lag])
        return (((hashes >> 32) * self.weights.shape[1]) >> 32).view(np.int64)

    def _choices(self, texts: RaggedArray) -> Iterator[_TokenChoices]:
        leaves = self.classes.leaves_of(texts.values)
        contexts = self.contexts(texts)
        _, n_buckets, branching = self.weights.shape
        # NumPy sums short rows much faster with a matrix product.
        row_sum_matrix = np.ones((branching, branching), np.float32)
        for start in range(0, len(leaves), _TOKENS_PER_BATCH):
            paths = self.classes.paths_to(leaves[start : start + _TOKENS_PER_BATCH])
            token_indices = start + paths.owners()
            class_ids = (paths.values // branching).astype(np.intp)
            buckets = contexts.take(token_indices, axis=1) + class_ids
            buckets -= buckets // n_buckets * n_buckets
            priors = self.classes.shares.take(class_ids, axis=0)
            exp_logits = priors * np.exp(
                sum(
                    pattern_weights.take(indices, axis=0)
                    for pattern_weights, indices in zip(
                        self.weights, buckets, strict=True
                    )
                )
            )
            target_indices = (
                np.arange(len(token_indices)),
                paths.values - class_ids * branching,
            )
            yield _TokenChoices(
                token_indices,
                target_indices,
                buckets,
                priors,
                exp_logits / (exp_logits @ row_sum_matrix),
            )


def unpack_gradient(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient and the visit count of each bucket.

    Each bucket's gradient sums to 0, so the last member's is derived from the others and its slot stores the visit count.
    """
    stored_gradient = sums[..., :-1]
    return (
        np.concatenate(
            [stored_gradient, -stored_gradient.sum(axis=-1, keepdims=True)], axis=-1
        ),
        sums[..., -1:],
    )
