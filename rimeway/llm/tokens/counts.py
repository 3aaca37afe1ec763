"""Token counts under a unigram model, by dynamic programming over a trie of pre-tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rimeway.llm.ragged import RaggedArray, row_sums
from rimeway.llm.texts import map_texts, is_utf8_start_byte
from rimeway.llm.tokens.machines import (
    UNKNOWN_PENALTY,
    Lexicon,
    PreTokeniser,
    lockstep_depth,
)
from rimeway.llm.tokens.model_file import NORMAL, PieceModel, read_model
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_pretokens`, and the best segmentation's `n_tokens` and `log_probability`.

    Each task builds a trie of the distinct pre-tokens in its chunk of documents. A node's Viterbi
    forward score is computed once for all pre-tokens with that prefix, and each document sums the
    counts at its terminal nodes. Out-of-vocabulary characters count as one token per byte.

    Returns one row per input row, including duplicates and null ids, without a shuffle. Texts are
    not truncated; null and empty texts give zeros. Other columns are ignored. See `read_model` for
    `model_path`, and `log_probabilities` for how a BPE vocabulary is scored.
    """
    fields = "n_pretokens bigint, n_tokens bigint, log_probability double"
    return map_texts(docs, _count_batch, fields, UnigramCounter(read_model(model_path)))


def log_probabilities(model: PieceModel) -> np.ndarray:
    """Return the unigram log probability of each piece.

    A BPE model only ranks its pieces, so the ranks are converted to probabilities with Zipf's law.
    The resulting token counts only approximate the lengths of BPE encodings. These scores are
    rounded to multiples of 1/1024 so that their sums are exact.
    """
    if not model.is_bpe:
        return model.scores
    sorted_costs = np.sort(-model.scores[model.kinds == NORMAL])
    ranks = np.searchsorted(sorted_costs, -model.scores) + 1
    harmonic_sum = np.sum(1 / ranks[model.kinds == NORMAL])
    return np.rint(-1024 * np.log(ranks * harmonic_sum)) / 1024


class Trie:
    """A trie of distinct, non-empty strings, with nodes numbered breadth-first from the root, 0.

    `levels` holds the first node at each depth from 1, followed by the first tail node. Tails are
    the suffixes of the few strings longer than `lockstep_depth`, each stored as a separate chain.
    """

    def __init__(self, strings: RaggedArray):
        rows = pc.sort_indices(strings.to_binary()).to_numpy()
        lengths = strings.lengths
        rows = rows.astype(np.intp)
        nodes = np.zeros(len(rows), np.intp)
        self.terminal = np.zeros(len(rows), np.intp)
        self.levels = [1]
        edges = np.zeros(len(strings.values) + 1, np.intp)
        for depth in range(min(lengths.max(initial=0), lockstep_depth(lengths))):
            edge = nodes << 8 | strings.values[strings.offsets[rows] + depth]
            is_new = np.concatenate([[True], edge[1:] != edge[:-1]])
            nodes = is_new.cumsum() + (self.levels[-1] - 1)
            edges[nodes], self.terminal[rows] = edge, nodes
            self.levels.append(int(nodes[-1]) + 1)
            is_active = lengths[rows] > depth + 1
            rows, nodes = rows[is_active], nodes[is_active]
        n_nodes = self.levels[-1]
        for row, node in zip(rows, nodes):
            tail = strings.values[slice(*strings.offsets[row : row + 2])][
                len(self.levels) - 1 :
            ]
            chain = np.arange(n_nodes, n_nodes + len(tail))
            edges[chain], self.terminal[row] = (
                np.append(node, chain[:-1]) << 8 | tail,
                chain[-1],
            )
            n_nodes += len(tail)
        self.parent, self.label = np.divmod(edges[:n_nodes], 256)


class UnigramCounter:
    """Counts the tokens in a chunk of texts."""

    def __init__(self, model: PieceModel):
        self._pre_tokeniser = PreTokeniser(model)
        self._backwards = Lexicon(
            {p.encode()[::-1]: i for p, i in model.normal_ids.items()}
        )
        self._scores = log_probabilities(model)
        fallback_score = self._scores[model.kinds == NORMAL].min() - UNKNOWN_PENALTY
        self._byte_scores = is_utf8_start_byte(np.arange(256)) * fallback_score

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        pretokens, indices = self._pre_tokeniser.split(texts)
        trie = Trie(pretokens)
        forward, token_counts = (
            per_node[trie.terminal] for per_node in self._forward(trie)
        )
        return {
            "n_pretokens": indices.lengths,
            "n_tokens": row_sums(token_counts[indices.values], indices.offsets),
            "log_probability": row_sums(forward[indices.values], indices.offsets),
        }

    def _forward(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Run the Viterbi forward pass, returning each node's best score and its token count."""
        ends, origins, scores = self._pieces_ending(trie)
        forward = np.full(len(trie.parent), -np.inf)
        token_counts = np.zeros(len(trie.parent), np.int64)
        forward[0] = 0
        bounds = np.searchsorted(ends, trie.levels).tolist()
        for level in map(slice, bounds, bounds[1:]):
            end, origin = ends[level], origins[level]
            candidate_scores = forward[origin] + scores[level]
            np.maximum.at(forward, end, candidate_scores)
            # Longer pieces come later, so they win ties.
            is_best = candidate_scores == forward[end]
            token_counts[end[is_best]] = token_counts[origin[is_best]] + 1

        best = memoryview(forward)
        counts = memoryview(token_counts)
        tail_matches = (
            memoryview(column[bounds[-1] :]) for column in (ends, origins, scores)
        )
        for end, origin, score in zip(*tail_matches):
            if best[origin] + score >= best[end]:
                best[end], counts[end] = best[origin] + score, counts[origin] + 1
        return forward, token_counts

    def _pieces_ending(self, trie: Trie) -> tuple[np.ndarray, ...]:
        """Return the end node, preceding node and score of each piece or byte in the trie."""
        end = ancestor = np.arange(1, len(trie.parent), dtype=np.int32)
        parent = trie.parent.astype(np.int32)
        state = np.zeros(len(end), np.int32)
        matches = [(end, parent[1:], self._byte_scores[trie.label[1:]])]
        while len(end):
            matched, state = self._backwards.step(state, trie.label.take(ancestor))
            end = end[matched]
            ancestor = parent.take(ancestor[matched])
            piece = self._backwards.piece.take(state)
            final = np.flatnonzero(piece >= 0)
            matches.append((end[final], ancestor[final], self._scores[piece[final]]))
        ends, origins, scores = map(np.concatenate, zip(*matches))
        order = np.argsort(ends, kind="stable")
        return ends[order], origins[order], scores[order]


def _count_batch(texts: pa.Array, counter: UnigramCounter) -> dict[str, np.ndarray]:
    return counter.count(texts)
