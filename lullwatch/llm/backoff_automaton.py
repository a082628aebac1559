"""An n-gram model as a weighted automaton with failure arcs.

Each history is a state, and each n-gram seen in training is an arc out of its history. A state
without an arc for the next token follows its failure arc to the next shorter history, applying
the backoff weight (Allauzen, Mohri and Roark, 2003). The empty history has an arc for every token.

Probabilities are smoothed with a Dirichlet prior on the shorter history (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)

They sum to one in every state and depend only on n-gram counts, so the part of the automaton
reachable by a batch of texts can be built from the counts of just the n-grams in that batch.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from lullwatch.llm import texts

# End-of-text token. As a history, it marks the start of the next text.
END_TOKEN = 0
ROOT_STATE = 0
_LANE_TOKENS = 64


class Grams(NamedTuple):
    """The distinct n-grams of a token sequence, stored as trie nodes.

    ROOT_STATE comes first, and `levels` holds the slice of nodes for each n-gram length. For each
    length, `ending_at` holds the node that ends at each position, or ROOT_STATE if there is none.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    levels: list[slice]
    ending_at: list[np.ndarray]

    @classmethod
    def of(cls, token_ids: np.ndarray, order: int) -> "Grams":
        """Build the trie. Ids must be contiguous from END_TOKEN; token `t` becomes node `t + 1`."""
        vocab_ids = np.arange(token_ids.max() + 1, dtype=np.int32)
        node_tables = [
            np.zeros((3, 1), np.int32),
            np.stack([0 * vocab_ids, vocab_ids, 0 * vocab_ids]),
        ]
        levels = [slice(1, len(vocab_ids) + 1)]
        ending_at = [token_ids + 1]
        for length in range(2, order + 1):
            nodes = ending_at[-1]
            # The sequence ends with END_TOKEN, so rolling also puts one before the first text.
            histories = np.roll(
                nodes if length == 2 else nodes * (token_ids != END_TOKEN), 1
            )
            positions = np.flatnonzero(histories)
            codes, arcs = pd.factorize(
                _arcs(histories[positions], token_ids[positions])
            )
            table = np.empty((3, len(arcs)), np.int32)
            table[0], table[1], table[2, codes] = (
                arcs >> 32,
                arcs & 0xFFFFFFFF,
                nodes[positions],
            )
            ending_at.append(np.zeros_like(token_ids))
            ending_at[-1][positions] = codes + levels[-1].stop
            node_tables.append(table)
            levels.append(slice(levels[-1].stop, levels[-1].stop + len(arcs)))
        return cls(*np.concatenate(node_tables, axis=1), levels, ending_at)

    def counts(self, token_mask: np.ndarray) -> np.ndarray:
        """Count how often each non-root node ends at a token selected by `token_mask`."""
        n_nodes = len(self.token)
        return sum(
            np.bincount(nodes[token_mask], minlength=n_nodes)
            for nodes in self.ending_at
        )[1:]

    def keys(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a hash per non-root node, stable across sequences. Unigram hashes are odd."""
        keys = token_hashes[self.token] | np.uint64(1)
        for level in self.levels[1:]:
            keys[level] += texts.mixed(keys[self.history[level]]) | np.uint64(1)
        return keys[1:]


class Automaton:
    """A backoff automaton for a set of n-grams, built from their counts in the training corpus."""

    def __init__(
        self, ngrams: Grams, counts: np.ndarray, unigram_probs: np.ndarray, prior: float
    ):
        self._order = len(ngrams.levels)
        probabilities = np.ones(len(counts))
        self._targets = np.arange(len(counts), dtype=np.int32)
        probabilities[ngrams.levels[0]] = unigram_probs
        for level in ngrams.levels[1:]:
            smoothed = counts[level] + prior * probabilities[ngrams.suffix[level]]
            probabilities[level] = smoothed / (counts[ngrams.history[level]] + prior)
            self._targets[level][ngrams.token[level] == END_TOKEN] = END_TOKEN + 1
        last_level = ngrams.levels[-1]
        self._targets[last_level] = self._targets[ngrams.suffix[last_level]]

        arcs = np.flatnonzero((counts > 0) | (ngrams.history == ROOT_STATE))[1:]
        self._arcs = pd.Index(_arcs(ngrams.history[arcs], ngrams.token[arcs]))
        self._weights, self._targets = (
            np.log10(probabilities[arcs]),
            self._targets[arcs],
        )
        self._failure_weights = np.log10(prior / (counts + prior))
        self._failures = ngrams.suffix

    def traverse(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        The sequence is split into lanes for vectorized processing. A state depends only on the
        last `order - 1` tokens, so overlapping the lanes by that many tokens brings each lane to
        the final state of the previous one.
        """
        overlap = self._order - 1
        padded = np.pad(
            token_ids,
            (overlap, -len(token_ids) % _LANE_TOKENS),
            constant_values=END_TOKEN,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_TOKENS)
        lanes = lanes[::_LANE_TOKENS]
        states = np.full(len(lanes), ROOT_STATE)
        weights = np.zeros(lanes.T.shape)
        for tokens, step_weights in zip(lanes.T.copy(), weights):
            arcs = self._arcs.get_indexer(_arcs(states, tokens))
            while len(unmatched := np.flatnonzero(arcs < 0)):
                step_weights[unmatched] += self._failure_weights[states[unmatched]]
                states[unmatched] = self._failures[states[unmatched]]
                arcs[unmatched] = self._arcs.get_indexer(
                    _arcs(states[unmatched], tokens[unmatched])
                )
            step_weights += self._weights[arcs]
            states = self._targets[arcs]
        return weights[overlap:].T.ravel()[: len(token_ids)]


def _arcs(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | tokens
