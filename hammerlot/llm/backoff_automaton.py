"""A weighted backoff automaton: the part of language-model scoring that runs inside one task.

Every n-gram seen in training is an arc from the state of its context, weighted with its smoothed
log-probability. Every state also has a failure arc to the state of its context without the first
word, which is followed when no arc matches and carries the probability left for unseen words
(Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models",
2003). A task builds only the states and arcs that its own block of text can reach.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from hammerlot.llm.arrays import GOLDEN_RATIO_64, factorize_hashes, mix64

# The hash of the token that ends a text. It sorts first, so it is also token 0 of every block.
END = 0
PSEUDO_COUNT = 0.1
N_BUCKETS = 64

_LANE_TOKENS = 128


def _extend_ngram_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    return mix64((context_keys + 1) * GOLDEN_RATIO_64 + word_keys)


def count_bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts are trusted alike if their counts have the same number of binary digits."""
    return np.frexp(counts.astype(np.float32))[1]


@dataclass(frozen=True)
class CorpusSize:
    """The number of training tokens, and of distinct ones."""

    n_tokens: int
    n_types: int

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Additive smoothing over the known tokens and one more that stands for all others."""
        return (counts + PSEUDO_COUNT) / (
            self.n_tokens + PSEUDO_COUNT * (self.n_types + 1)
        )


@dataclass(frozen=True)
class TokenBlock:
    """Some texts as one stream of ``tokens``, which index the sorted hashes in ``vocabulary``.

    Each text is followed by `END`, which is also the only context of the next one's first word.
    """

    vocabulary: np.ndarray
    tokens: np.ndarray
    is_training: np.ndarray

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1, 2, ...: the key of the n-gram that ends at each token, and if one does."""
        words = keys = self.vocabulary[self.tokens]
        fits = can_grow = np.ones(len(words), bool)
        while True:
            yield keys, fits
            keys = _extend_ngram_keys(np.roll(keys, 1), words)
            fits = np.roll(can_grow, 1)
            can_grow = fits & (self.tokens != END)


@dataclass(frozen=True)
class Ngrams:
    """A block's distinct n-grams of one length, with their ``counts`` in the whole corpus.

    ``context`` and ``suffix`` index the next shorter n-grams, without the last and the first word.
    ``trained`` lists the n-gram of every training position of the block.
    """

    keys: np.ndarray
    counts: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    trained: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each wanted key, and whether training has seen that n-gram."""
        index = self.keys.searchsorted(wanted)
        exists = np.zeros(len(wanted), bool)
        valid = np.flatnonzero(index < len(self.keys))
        exists[valid] = (self.keys[index[valid]] == wanted[valid]) & (
            self.counts[index[valid]] > 0
        )
        return index, exists


def link_ngrams(block: TokenBlock, counts: list[np.ndarray]) -> list[Ngrams]:
    """The block's n-grams by length, given the corpus ``counts`` of their sorted keys."""
    nothing = np.zeros(len(block.vocabulary), np.int32)
    levels = [Ngrams(block.vocabulary, counts[0], nothing, nothing, nothing[:0])]
    shorter = block.tokens
    for totals, (keys, fits) in zip(
        counts[1:], islice(block.ngrams(), 1, None), strict=False
    ):
        distinct, place = factorize_hashes(keys[fits])
        position = np.empty(len(distinct), np.int32)
        position[place] = np.flatnonzero(fits)
        trained = place[block.is_training[fits]]
        levels.append(
            Ngrams(distinct, totals, shorter[position - 1], shorter[position], trained)
        )
        shorter = np.zeros(len(fits), np.int32)
        shorter[fits] = place
    return levels


class BackoffAutomaton:
    """An interpolated n-gram model in backoff form. A state is an n-gram's length and index.

    ``trust[n - 2, count_bucket(c)]`` is the weight of an n-gram's relative frequency against the
    probability under its shorter context, when its own context was seen ``c`` times.
    """

    def __init__(self, levels: list[Ngrams], corpus: CorpusSize, trust: np.ndarray):
        self._levels = levels
        probability = corpus.word_probability(levels[0].counts)
        self._arc_weights = [np.log10(probability)]
        self._failure_weights = []
        for contexts, ngrams, weights in zip(levels, levels[1:], trust, strict=False):
            bucket = count_bucket(contexts.counts)
            share = weights[bucket][ngrams.context]
            frequency = ngrams.counts / np.maximum(contexts.counts, 1)[ngrams.context]
            probability = share * frequency + (1 - share) * probability[ngrams.suffix]
            self._arc_weights.append(np.log10(probability))
            self._failure_weights.append(np.log10(1 - weights)[bucket])

    def _advance(
        self, length: np.ndarray, state: np.ndarray, token: np.ndarray
    ) -> np.ndarray:
        """Move each lane's state over its next ``token``, and return the weight of that move."""
        words = self._levels[0].keys[token]
        longest = len(self._levels) - 1
        weight = np.zeros(len(token))
        waiting = np.ones(len(token), bool)
        for n in range(longest, 0, -1):
            contexts = self._levels[n - 1]
            arcs = self._levels[n]
            lanes = np.flatnonzero(waiting & (length == n))
            arc, exists = arcs.find(
                _extend_ngram_keys(contexts.keys[state[lanes]], words[lanes])
            )

            moved, arc = lanes[exists], arc[exists]
            weight[moved] += self._arc_weights[n][arc]
            state[moved] = arcs.suffix[arc] if n == longest else arc
            length[moved], waiting[moved] = min(n + 1, longest), False

            failed = lanes[~exists]
            weight[failed] += self._failure_weights[n - 1][state[failed]]
            length[failed], state[failed] = n - 1, contexts.suffix[state[failed]]

        weight[waiting] += self._arc_weights[0][token[waiting]]
        afresh = waiting | (token == END)
        length[afresh], state[afresh] = 1, token[afresh]
        return weight

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of each token of the block, from one left-to-right traversal.

        The stream is cut into lanes that advance side by side. A state remembers only the last few
        tokens, so a lane finds its own by first reading those before it.
        """
        run_up = len(self._levels) - 1
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.pad(tokens, (run_up, _LANE_TOKENS), constant_values=END)
        length = np.ones(n_lanes, np.int64)
        state = np.full(n_lanes, END)
        steps = [
            self._advance(length, state, padded[step::_LANE_TOKENS][:n_lanes])
            for step in range(run_up + _LANE_TOKENS)
        ]
        return np.stack(steps[run_up:], axis=1).ravel()[: len(tokens)]

    def word_log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of each token without any context."""
        return self._arc_weights[0][tokens]
