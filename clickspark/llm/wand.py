"""Block-max WAND (Ding and Suel, 2011) over one shard, vectorized across a batch of queries.

Documents are scanned in order, and each query keeps a threshold that rises to its k-th best score
so far. Short posting lists are scored first, while long lists contribute only the maximum of the
document's block as an upper bound. A document whose bound reaches the threshold is a pivot, and
only pivots are fully scored against the long lists. To use vector instructions, all queries advance
together, one stride of documents at a time.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickspark.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from clickspark.llm.postings import Shard

BLOCK_SIZE = 8
STRIDE_SIZE = 16 * BLOCK_SIZE
MAX_LONG_LISTS = 1024

# Term scores are quantized to this step, so sums are exact and ties are consistent across shards.
_SCORE_PRECISION = 2.0**-32
# Upper bounds are summed in float32; this margin covers the rounding error.
_UPPER_BOUND_MARGIN = 1.001


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, document id and score."""

    query: np.ndarray
    doc: np.ndarray
    score: np.ndarray


class _Stride(NamedTuple):
    """Short-list postings and a dense long-list impact matrix for a range of consecutive documents.

    Consecutive ``offsets`` delimit each document's postings.
    """

    offsets: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    long_impacts: np.ndarray


class _QueryTerms(NamedTuple):
    """The packed list of ``queries`` and the idf for each term in a query batch.

    ``places`` maps each shard term to its index among the query terms, or to -1 if absent.
    """

    n_queries: int
    queries: pa.Array
    idf: np.ndarray
    places: np.ndarray

    def lists(self, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices of the queried terms, their idf, flattened query lists and offsets."""
        indices = self.places.take(terms)
        query_dtype = np.min_scalar_type(self.n_queries)
        matched = np.flatnonzero(indices >= 0)
        indices = indices.take(matched)
        data, offsets = flatten_bytes(self.queries.take(indices))
        return (
            matched,
            self.idf.take(indices),
            data.view(query_dtype),
            offsets // query_dtype.itemsize,
        )


class ShardSearcher:
    """Searches a shard using precomputed impacts (BM25 term scores before idf) and block maxima."""

    def __init__(self, shard: Shard, mean_length: float, k1: float, b: float) -> None:
        self.pairs_scored = 0
        self._shard = shard
        length_norm = k1 * (1 - b + b * shard.lengths / mean_length)
        impacts = shard.counts * (k1 + 1) / (shard.counts + length_norm[shard.texts])
        terms = np.arange(len(shard.terms)).repeat(shard.list_sizes)

        longest_lists = np.argsort(-shard.list_sizes)[:MAX_LONG_LISTS]
        self._long = longest_lists[shard.list_sizes[longest_lists] >= BLOCK_SIZE]
        long_list_index = np.full(len(shard.terms), -1)
        long_list_index[self._long] = np.arange(len(self._long))
        self._block_max = np.zeros(
            (-(-len(shard.ids) // BLOCK_SIZE), len(self._long)), np.float32
        )
        self._strides = []
        for start in range(0, len(shard.ids), STRIDE_SIZE):
            in_stride = np.flatnonzero(
                (start <= shard.texts) & (shard.texts < start + STRIDE_SIZE)
            )
            in_stride = in_stride[
                (shard.texts[in_stride] - start)
                .astype(np.uint16)
                .argsort(kind="stable")
            ]
            docs = shard.texts[in_stride] - start
            list_indices = long_list_index[terms[in_stride]]
            is_short = list_indices < 0
            block_max = self._block_max[
                start // BLOCK_SIZE : (start + STRIDE_SIZE) // BLOCK_SIZE
            ]
            long_impacts = np.zeros((len(block_max) * BLOCK_SIZE, len(self._long)))
            long_impacts[docs[~is_short], list_indices[~is_short]] = impacts[
                in_stride[~is_short]
            ]
            block_max[:] = long_impacts.reshape(
                len(block_max), BLOCK_SIZE, len(self._long)
            ).max(axis=1)
            offsets = docs[is_short].searchsorted(np.arange(len(long_impacts) + 1))
            postings = offsets, terms[in_stride[is_short]], impacts[in_stride[is_short]]
            self._strides.append(_Stride(*postings, long_impacts))

    def search(
        self, queries: Shard, idf: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top ``k`` documents that reach its minimum score, ties broken by id."""
        query_terms = self._match_terms(queries, idf)
        matched, matched_idf, query_indices, offsets = query_terms.lists(self._long)
        long_idf = np.zeros(len(self._long))
        long_idf[matched] = matched_idf
        long_term_mask = np.zeros((query_terms.n_queries, len(self._long)), np.float32)
        long_term_mask[query_indices, matched.repeat(np.diff(offsets))] = 1
        block_bounds = _upper_bounds(self._block_max * long_idf, long_term_mask)

        top_scores = np.repeat(
            np.maximum(min_scores, _SCORE_PRECISION)[:, None], k, axis=1
        )
        candidates = []
        for stride_index, stride in enumerate(self._strides):
            partial_scores = _score_short_lists(stride, query_terms)
            by_block = partial_scores.reshape(-1, BLOCK_SIZE, query_terms.n_queries)
            required_scores = (
                top_scores[:, 0]
                - block_bounds[stride_index * STRIDE_SIZE // BLOCK_SIZE :][
                    : len(by_block), None
                ]
            )
            is_pivot = (by_block >= required_scores).reshape(partial_scores.shape)
            docs = np.flatnonzero(is_pivot.any(axis=1))
            active = np.flatnonzero(is_pivot.any(axis=0))
            self.pairs_scored += len(docs) * len(active)

            long_scores = stride.long_impacts[docs] * long_idf
            short_scores = partial_scores.take(active, axis=1)[docs]
            is_competitive = (
                short_scores + _upper_bounds(long_scores, long_term_mask[active])
                >= top_scores[active, 0]
            ).any(axis=0)
            active = active[is_competitive]
            scores = (
                long_term_mask[active] @ _quantize_scores(long_scores).T
                + short_scores.T[is_competitive]
            )
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            row, column = np.nonzero(scores >= top_scores[active, :1])
            candidates.append(
                (
                    active[row],
                    stride_index * STRIDE_SIZE + docs[column],
                    scores[row, column],
                )
            )

        query, doc, score = map(np.concatenate, zip(*candidates))
        meets_threshold = score >= top_scores[query, 0]
        return _top_k_per_query(
            Hits(
                query[meets_threshold],
                self._shard.ids[doc[meets_threshold]],
                score[meets_threshold],
            ),
            k,
        )

    def _match_terms(self, queries: Shard, idf: np.ndarray) -> _QueryTerms:
        positions = self._shard.terms.searchsorted(queries.terms)
        matched = np.flatnonzero(positions < len(self._shard.terms))
        matched = matched[
            self._shard.terms[positions[matched]] == queries.terms[matched]
        ]
        query_term_index = np.full(len(self._shard.terms), -1, np.int32)
        query_term_index[positions[matched]] = matched
        query_indices = queries.texts.astype(np.min_scalar_type(len(queries.ids)))
        query_lists = binary_array(
            query_indices,
            query_indices.itemsize * lengths_to_offsets(queries.list_sizes),
        )
        return _QueryTerms(len(queries.ids), query_lists, idf, query_term_index)


def _score_short_lists(stride: _Stride, query_terms: _QueryTerms) -> np.ndarray:
    """Return the partial score from the short posting lists for each document and query.

    Documents are accumulated one at a time so that their scores stay in the CPU cache.
    """
    matched, idf, queries, offsets = query_terms.lists(stride.terms)
    term_scores = _quantize_scores(stride.impacts.take(matched) * idf)
    fanout = np.diff(offsets)
    scores = np.empty((len(stride.long_impacts), query_terms.n_queries))
    for doc_scores, (start, stop) in zip(
        scores, pairwise(matched.searchsorted(stride.offsets).tolist())
    ):
        weights = term_scores[start:stop].repeat(fanout[start:stop])
        doc_scores[:] = np.bincount(
            queries[offsets[start] : offsets[stop]], weights, len(doc_scores)
        )
    return scores


def _upper_bounds(term_scores: np.ndarray, term_mask: np.ndarray) -> np.ndarray:
    """Return an upper bound on each query's exact score for each row of term scores."""
    return (_UPPER_BOUND_MARGIN * (term_scores + _SCORE_PRECISION)).astype(
        np.float32
    ) @ term_mask.T


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    scores /= _SCORE_PRECISION
    np.ceil(scores, out=scores)
    scores *= _SCORE_PRECISION
    return scores


def _top_k_per_query(hits: Hits, k: int) -> Hits:
    order = np.lexsort((hits.doc, -hits.score, hits.query))
    queries = hits.query[order]
    top_indices = order[np.arange(len(order)) - queries.searchsorted(queries) < k]
    return Hits(*(column[top_indices] for column in hits))
