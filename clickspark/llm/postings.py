"""Inverted index for a single shard of documents.

A term is a lowercased run of letters and digits, identified by its 64-bit hash.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from clickspark.llm.arrays import lengths_to_offsets, concat_ranges, split_words

SHARD_SCHEMA = (
    "ids array<long>, lengths array<long>, terms array<long>, list_sizes array<int>, "
    "texts binary, counts binary"
)

_TERM_SEPARATOR_PATTERN = r"[^\pL\pN]+"
_POSTING_TYPE = np.dtype("<i4")


class Shard(NamedTuple):
    """An index shard with document ``ids``, ``lengths`` and posting lists for sorted ``terms``.

    Posting lists are stored contiguously. Each posting is a document index (``texts``, ascending
    within a list) and the term frequency in that document (``counts``).
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, texts: pa.Array) -> "Shard":
        """Build a shard from document IDs and texts.

        Documents are ordered by most frequent term, then by descending length, to keep block-max
        bounds tight.
        """
        token_docs, token_terms, terms = _tokenize(texts)
        lengths = np.bincount(token_docs, minlength=len(ids))
        pairs, counts = np.unique(
            token_terms * len(ids) + token_docs, return_counts=True
        )
        term_idx, doc_idx = np.divmod(pairs, len(ids))
        top_term_keys = np.zeros(len(ids), np.int64)
        np.maximum.at(top_term_keys, doc_idx, counts * len(terms) + term_idx)
        doc_order = np.lexsort((-lengths, top_term_keys % max(1, len(terms))))
        doc_idx = doc_order.argsort()[doc_idx]
        posting_order = (term_idx * len(ids) + doc_idx).argsort()
        postings = doc_idx[posting_order], counts[posting_order]
        return cls(
            ids[doc_order], lengths[doc_order], terms, np.bincount(term_idx), *postings
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row_idx: int) -> "Shard":
        """Deserialize a shard from one row of a batch with ``SHARD_SCHEMA``."""
        scalars = [batch[name][row_idx] for name in cls._fields]
        postings = (
            np.frombuffer(scalar.as_buffer(), _POSTING_TYPE) for scalar in scalars[-2:]
        )
        return cls(*(scalar.values.to_numpy() for scalar in scalars[:-2]), *postings)

    def to_row(self) -> list[list]:
        """Serialize the shard as the columns of a single-row batch with ``SHARD_SCHEMA``."""
        return [[a] for a in self[:-2]] + [
            [a.astype(_POSTING_TYPE).tobytes()] for a in self[-2:]
        ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's document index and term index, along with the sorted term hashes."""
    doc_idx, word_ids, vocab = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(vocab), _TERM_SEPARATOR_PATTERN)
    is_non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
    part_bytes = (
        parts.flatten()
        .filter(is_non_empty)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, part_bytes), np.uint64).view(np.int64)
    terms, part_to_term = np.unique(hashes, return_inverse=True)
    n_parts = np.bincount(
        pc.list_parent_indices(parts).to_numpy()[is_non_empty], minlength=len(vocab)
    )
    part_idx = concat_ranges(lengths_to_offsets(n_parts)[word_ids], n_parts[word_ids])
    return doc_idx.repeat(n_parts[word_ids]), part_to_term[part_idx], terms
