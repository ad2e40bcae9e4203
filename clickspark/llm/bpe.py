"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

That library is used only to normalise and pre-tokenize text with uncommon characters. Merges are
always applied by the backtracking encoder, once per distinct word, and decoding gathers bytes
through a token offset table.
"""

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Tokenizer

from clickspark.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    slices_by_size,
)
from clickspark.llm.documents import to_utf8
from clickspark.llm.merges import BacktrackingEncoder
from clickspark.llm.tasks import RecordBatches, ColumnBatches, chunks, map_batches

_ID_TYPE = np.dtype("<i4")
_DECODE_BATCH_IDS = 1 << 20
_WORD_CACHE_SIZE = 1 << 18
_EMPTY_VOCAB = {"vocab": {}, "merges": []}
# Code point offset added to a word's last symbol in vocabularies with an end-of-word suffix.
_WORD_END_SHIFT = 0x1000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Byte-level BPE pre-tokenization patterns: the first drops whitespace and the second keeps it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin and Cyrillic text that is already in NFC and behaves the same in all Unicode versions.
_SIMPLE_TEXT_RE = re.compile(r"[\t-\r\x20-\x7e\xa1-\u024f\u0400-\u045f]*")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    match_special: bool = True,
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning its id and ``token_ids``.

    ``tokenizer_path`` points to a byte-level BPE tokenizer in JSON. No special tokens are added,
    but those that appear in a text are mapped to their ids if ``match_special`` is set. Null text
    is treated as empty. Every row is returned regardless of its id, other columns are ignored,
    and empty input gives an empty result.
    """
    step = partial(_encode_batches, match_special)
    return _map_with_tokenizer(
        docs_df, tokenizer_path, id_col, to_utf8(text_col), step, "token_ids array<int>"
    )


def decode(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` text, including special tokens.

    A null array is treated as empty. Null and out-of-vocabulary token ids are skipped.
    """
    ids = coalesce(array_compact(ids_col), array()).cast("array<long>")
    return _map_with_tokenizer(
        docs_df, tokenizer_path, id_col, ids, _decode_batches, "decoded string"
    )


def round_trip(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning the id, ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, as training data loaders expect.
    """
    schema = "n_tokens long, packed_ids binary, decoded string"
    return _map_with_tokenizer(
        docs_df, tokenizer_path, id_col, to_utf8(text_col), _round_trip_batches, schema
    )


class Codec:
    """Batch encoder and decoder for one tokenizer, operating on Arrow arrays of texts."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self._word_pattern = regex.compile(_word_pattern(spec))
        self._lower_case = {"type": "Lowercase"} in _flatten_steps(spec["normalizer"])
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        self._marks_word_ends = bool(suffix)

        def to_symbols(token: str) -> str:
            ends_word = suffix and token.endswith(suffix)
            return _mark_word_end(token.removesuffix(suffix)) if ends_word else token

        token_to_id = {
            to_symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in model["merges"]
        )
        merges = [(left, to_symbols(right)) for left, right in merge_pairs]
        self._encoder = BacktrackingEncoder(
            [s for s in token_to_id if len(s) == 1], merges
        )
        self._packed = [
            _pack_token_id(token_to_id[token]) for token in self._encoder.tokens
        ]

        hf_tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | _EMPTY_VOCAB})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._encode_word = lru_cache(_WORD_CACHE_SIZE)(self._encode_new_word)

        self._to_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        to_bytes = _token_to_bytes if self._to_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._offset_table = pa.array(token_bytes, pa.large_binary())

    def encode(
        self, texts: pa.Array, match_special: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        pieces = binary_array(data, split_points).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded_pieces = [
            self._encode_piece(piece, match_special) for piece in distinct_pieces
        ]
        ids, offsets = flatten_bytes(
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(_ID_TYPE),
            offsets[split_points.searchsorted(text_offsets)] // _ID_TYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id sequences to text. Tokens are space-joined if the tokenizer has no decoder."""
        unknown_idx = np.flatnonzero((ids < 0) | (ids >= len(self._offset_table)))
        tokens = self._offset_table.take(np.delete(ids, unknown_idx)).fill_null(b"")
        separator = pa.scalar(b"" if self._to_bytes else b" ", pa.large_binary())
        texts = pc.binary_join(
            list_array(tokens, offsets - unknown_idx.searchsorted(offsets)), separator
        )
        if self._to_bytes:
            return pa.array(
                [t.decode(errors="replace") for t in texts.to_pylist()], pa.string()
            )
        return texts.cast(pa.string())

    def _encode_piece(self, piece: bytes, match_special: bool) -> bytes:
        text = piece.decode(errors="replace")
        if not (match_special and self._special_pattern.search(text)):
            return self._encode_ordinary(text)
        return b"".join(
            (
                _pack_token_id(self._special[part])
                if i % 2
                else self._encode_ordinary(part)
            )
            for i, part in enumerate(self._special_pattern.split(text))
        )

    def _encode_ordinary(self, text: str) -> bytes:
        if _SIMPLE_TEXT_RE.fullmatch(text):
            words = self._word_pattern.findall(
                text.lower() if self._lower_case else text
            )
        else:
            normalized = (
                self._normalizer.normalize_str(text) if self._normalizer else text
            )
            words = [
                _token_to_bytes(w).decode()
                for w, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        return b"".join(map(self._encode_word, words))

    def _encode_new_word(self, word: str) -> bytes:
        symbols, _ = codecs.charmap_decode(word.encode(), "strict", _BYTE_TO_SYMBOL)
        tokens = self._encoder.encode(
            _mark_word_end(symbols) if self._marks_word_ends else symbols
        )
        return b"".join([self._packed[token] for token in tokens])


def _flatten_steps(component: dict | None) -> list[dict]:
    """Flatten a possibly nested tokenizer component into a list of steps."""
    children = component and (
        component.get("normalizers") or component.get("pretokenizers")
    )
    return (
        [step for child in children for step in _flatten_steps(child)]
        if children
        else [component] * bool(component)
    )


def _word_pattern(spec: dict) -> str:
    """Return the pre-tokenization regex. Only tokenizers that encode word by word are supported."""
    model = spec["model"]
    pre_tokenizers = _flatten_steps(spec["pre_tokenizer"]) or [{}]
    split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    drops_whitespace = pre_tokenizers[:-1] == [split_step | {"invert": True}]
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    supported_normalizers += [
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    ] * drops_whitespace
    byte_level_step = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": not drops_whitespace,
    }
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
        or any(
            step not in supported_normalizers
            for step in _flatten_steps(spec["normalizer"])
        )
        or len(pre_tokenizers) != 1 + drops_whitespace
        or not byte_level_step.items() <= pre_tokenizers[-1].items()
        or any(step["type"] != "ByteLevel" for step in _flatten_steps(spec["decoder"]))
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    return _WORD_PATTERN if drops_whitespace else _SPACE_PREFIXED_WORD_PATTERN


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split into independently encodable pieces.

    Every supported tokenizer starts a new word before whitespace that follows a visible ASCII
    character, and before a space that precedes any visible character.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_space = data == 0x20
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    is_split[1:-1] = (is_space | ((data >= 0x09) & (data <= 0x0D)))[
        1:
    ] & is_visible_ascii[:-1]
    is_non_space_lead = (data > 0xC0) & np.logical_and.reduce(
        [data != lead for lead in _UNICODE_SPACE_LEAD_BYTES]
    )
    is_split[:-2] |= is_space[:-1] & (is_visible_ascii | is_non_space_lead)[1:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_TYPE.itemsize, "little")


def _byte_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 maps to itself; other bytes use symbols from U+0100."""
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    remapped_bytes = sorted(set(range(0x100)) - set(visible_bytes))
    return {chr(b): b for b in visible_bytes} | {
        chr(0x100 + i): b for i, b in enumerate(remapped_bytes)
    }


_SYMBOL_TO_BYTE = _byte_alphabet()
_BYTE_TO_SYMBOL = "".join(sorted(_SYMBOL_TO_BYTE, key=_SYMBOL_TO_BYTE.get))


def _token_to_bytes(token: str) -> bytes:
    byte_values = [_SYMBOL_TO_BYTE.get(symbol) for symbol in token]
    return token.encode() if None in byte_values else bytes(byte_values)


_get_codec = lru_cache(maxsize=1)(Codec)


def _map_with_tokenizer(
    docs_df: DataFrame,
    tokenizer_path: str,
    id_col: str,
    value: Column,
    step: Callable,
    schema: str,
) -> DataFrame:
    """Map ``step`` over batches, broadcasting the fixed-size tokenizer to load once per worker."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _word_pattern(json.loads(definition))
    definition_bc = docs_df.sparkSession.sparkContext.broadcast(definition)
    input_df = docs_df.select(
        col(id_col).cast("long").alias("id"), value.alias("value")
    )
    result_df = map_batches(
        input_df, partial(_with_codec, definition_bc, step), f"id long, {schema}"
    )
    return result_df.withColumnRenamed("id", id_col)


def _with_codec(
    definition: Broadcast, step: Callable, batches: RecordBatches
) -> ColumnBatches:
    return step(_get_codec(definition.value), batches)


def _encode_batches(
    match_special: bool, codec: Codec, batches: RecordBatches
) -> ColumnBatches:
    for chunk in chunks(batches, "value"):
        yield chunk["id"], list_array(*codec.encode(chunk["value"], match_special))


def _decode_batches(codec: Codec, batches: RecordBatches) -> ColumnBatches:
    for batch in batches:
        for row_slice in slices_by_size(
            pc.list_value_length(batch["value"]).to_numpy(), _DECODE_BATCH_IDS
        ):
            yield batch["id"][row_slice], codec.decode(
                *flatten_lists(batch["value"][row_slice])
            )


def _round_trip_batches(codec: Codec, batches: RecordBatches) -> ColumnBatches:
    for chunk in chunks(batches, "value"):
        ids, offsets = codec.encode(chunk["value"])
        packed_ids = binary_array(ids, offsets * _ID_TYPE.itemsize)
        yield chunk["id"], np.diff(offsets), packed_ids, codec.decode(ids, offsets)
