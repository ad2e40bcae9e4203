"""Brute-force reference implementations of the corpus operators, over (id, text) rows."""

import math
import re
from collections import Counter

import numpy as np
import regex
from xxhash import xxh64_intdigest

from tests.llm.corpus import to_sorted_tuples


def reference_connected_components(ids: list, adjacency: list[list[bool]]) -> list:
    """Return the smallest non-null id in each node's component, given an adjacency matrix."""
    result = []
    for start in range(len(ids)):
        visited, stack = {start}, [start]
        while stack:
            unvisited = {
                node for node, edge in enumerate(adjacency[stack.pop()]) if edge
            } - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            min((ids[node] for node in visited if ids[node] is not None), default=None)
        )
    return result


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    adjacency = [[(a ^ b).bit_count() <= 3 for b in fingerprints] for a in fingerprints]
    components = reference_connected_components(ids, adjacency)
    return to_sorted_tuples(
        list(zip(ids, (f"{fp:016x}" for fp in fingerprints), components))
    )


def count_terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{N}]+", "".join(map(str.lower, text or ""))))


def reference_top_k_search(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    term_freqs = [count_terms(text) for _, text in rows]
    doc_freq = Counter(t for tf in term_freqs for t in tf)
    avg_len = np.mean([tf.total() for tf in term_freqs])

    def bm25(tf: Counter, term: str) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * doc_lens[id(tf)] / avg_len))
        )

    doc_lens = {id(tf): tf.total() for tf in term_freqs}
    hits = []
    for query_id, text in queries:
        query_terms = count_terms(text).keys()
        scores = [
            math.fsum(bm25(tf, term) for term in query_terms & tf.keys())
            for tf in term_freqs
        ]
        ranked = sorted((-s, i is None, i) for s, (i, _) in zip(scores, rows) if s)[:k]
        hits += [(query_id, rank, i, -s) for rank, (s, _, i) in enumerate(ranked, 1)]
    return to_sorted_tuples(hits)


def reference_mixing_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_duplicate[start : start + window] = True
            seen.add(data[start : start + window])
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        deduped_bytes = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results[doc_id] = (doc_id, len(data), spans.tolist(), deduped_bytes)
    return to_sorted_tuples([results[doc_id] for doc_id, _ in rows])
