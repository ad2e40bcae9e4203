"""Test the backtracking encoder against naive BPE, and full texts against ``tokenizers``."""

import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickspark.llm import bpe
from clickspark.llm.merges import BacktrackingEncoder
from tests.llm.corpus import to_sorted_tuples, create_documents_df, edge_case_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'LL",
    "'",
    "a",
    "É",
    "é",
    "́",
    "Σ",
    "İ",
    "1",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "<|endoftext|>",
    "</w>",
    "東",
    "!",
    "—",
]


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer]:
    path = bpe.resolve_tokenizer_path(name)
    return bpe.Codec(Path(path).read_text()), Tokenizer.from_file(path)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        pos = min(ranked)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_reference_bpe_on_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    encoder = BacktrackingEncoder("abc", merges)
    for _ in range(150):
        word = "".join(rng.choices(tokens, k=rng.randrange(8)))
        assert [encoder.tokens[t] for t in encoder.encode(word)] == reference_bpe_merge(
            word, merges
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=3,
    )
)
def test_codec_matches_tokenizers_on_arbitrary_text(name, texts):
    codec, tokenizer = both(name)
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected
    assert codec.decode(ids, offsets).to_pylist() == tokenizer.decode_batch(
        expected, False
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_on_edge_case_rows(spark, name):
    path = bpe.resolve_tokenizer_path(name)
    tokenizer = both(name)[1]
    docs = create_documents_df(spark, edge_case_rows())
    ids = [
        (i, tokenizer.encode(t or "", add_special_tokens=False).ids)
        for i, t in edge_case_rows()
    ]
    round_trips = [
        (i, len(x), np.array(x, "<u4").tobytes(), tokenizer.decode(x, False))
        for i, x in ids
    ]
    encoded_df = bpe.encode(docs, path)
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(ids)
    assert to_sorted_tuples(bpe.decode(encoded_df, path)) == to_sorted_tuples(
        [(t[0], t[3]) for t in round_trips]
    )
    assert to_sorted_tuples(bpe.round_trip(docs, path)) == to_sorted_tuples(round_trips)
    assert bpe.round_trip(create_documents_df(spark, []), path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [320, None, -1, 10**6, 320])]
    ids_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_df = bpe.decode(ids_df, bpe.resolve_tokenizer_path(TOKENIZER_FILES[0]))
    assert dict(decoded_df.collect()) == {1: "", 2: "a</w> a</w>"}


def test_special_tokens_can_be_encoded_as_plain_text():
    ids, _ = both(TOKENIZER_FILES[0])[0].encode(
        pa.array(["<|endoftext|>"]), match_special=False
    )
    assert len(ids) > 1 and ids.max() < 49406


def test_unsupported_tokenizer_config_raises():
    spec = json.loads(Path(bpe.resolve_tokenizer_path(TOKENIZER_FILES[1])).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Codec(json.dumps(spec | {"normalizer": {"type": "Strip"}}))
