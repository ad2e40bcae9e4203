"""Binary hashed n-gram features over words and word shapes.

A word shape keeps the case pattern and punctuation ("Aa," for "Hello,"), and a word that repeats
the previous one gets a special shape. Shape features help a model trained on few rows generalize
to out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa

from clickspark.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)

WORD_ORDERS = (1, 2)
SHAPE_ORDERS = (1, 2, 3, 4)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REPEAT_SHAPE = np.uint64(1)


def _build_shape_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0x80:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        table[list(chars.encode())] = ord(chars[0])
    return table


_BYTE_TO_SHAPE = _build_shape_table()


def extract_hashed_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (document index, feature index) pairs as two parallel arrays.

    Feature indices are less than ``2 ** bits``.
    """
    doc_idx, word_ids, vocab = split_words(texts)
    data, offsets = flatten_bytes(vocab)
    shape_hashes = _hash_shapes(data, offsets)[word_ids]
    shape_hashes[~run_start_mask(doc_idx, word_ids)] = _REPEAT_SHAPE
    streams = (
        (_hash_strings(data, offsets)[word_ids], WORD_ORDERS),
        (shape_hashes, SHAPE_ORDERS),
    )

    pair_dtype = np.min_scalar_type(len(texts) << bits)
    doc_idx = doc_idx.astype(pair_dtype) << bits
    pair_chunks = []
    for salt, (stream, orders) in enumerate(streams):
        ngram_hashes = np.full(len(stream) + 1, salt, np.uint64)
        for order in range(1, max(orders) + 1):
            ngram_hashes = _mix_hash(ngram_hashes[:-1] + stream[order - 1 :])
            if order in orders:
                start_doc = doc_idx[: len(ngram_hashes)]
                end_doc = doc_idx[order - 1 :]
                pair_chunks.append(
                    (start_doc | (ngram_hashes >> (64 - bits)).astype(pair_dtype))[
                        start_doc == end_doc
                    ]
                )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[run_start_mask(pairs)].astype(np.int64)
    return pairs >> bits, pairs & ((1 << bits) - 1)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values ^= values >> 29
    values *= _HASH_MULTIPLIER
    return values


def _hash_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    positions = concat_ranges(np.ones_like(lengths), lengths).astype(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_mix_hash(_mix_hash(positions << 8 | data)), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def _hash_shapes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    char_classes = _BYTE_TO_SHAPE[data]
    keep_mask = run_start_mask(char_classes)
    keep_mask[offsets[offsets < len(data)]] = True
    return _hash_strings(
        char_classes[keep_mask], lengths_to_offsets(keep_mask)[offsets]
    )
