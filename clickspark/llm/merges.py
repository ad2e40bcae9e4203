"""Linear-time byte-pair encoding (BPE) of a word, using longest matches and backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that BPE encodes their concatenation as the same two tokens (Berglund and van der Merwe, 2023). The
encoder greedily picks the longest token compatible with the previous one and backtracks if there
is none. Each prefix has a unique encoding, so no position is reached twice.
"""

from collections.abc import Sequence
from functools import lru_cache

import ahocorasick

_NO_MERGE_RANK = float("inf")
_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingEncoder:
    """BPE encoder for an alphabet of single-character ``symbols`` and rank-ordered ``merges``.

    Token IDs are assigned by rank: the base symbols first, then the result of each merge.
    """

    def __init__(
        self, symbols: Sequence[str], merges: Sequence[tuple[str, str]]
    ) -> None:
        self.tokens = [*symbols, *(left + right for left, right in merges)]
        token_to_id = {token: token_id for token_id, token in enumerate(self.tokens)}
        self._parts = [(token_id, token_id) for token_id in range(len(symbols))]
        self._parts += [
            (token_to_id[left], token_to_id[right]) for left, right in merges
        ]
        self._merged = {
            self._parts[t]: t for t in range(len(symbols), len(self.tokens))
        }
        if len(token_to_id) < len(self.tokens) or any(
            max(p) >= t for p, t in self._merged.items()
        ):
            raise ValueError("Every token must come from one merge of earlier tokens")

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        reachable = [True] * len(self.tokens)
        for token_id, (left, right) in enumerate(self._parts):
            if token_id >= len(symbols):
                parts_reachable = reachable[left] and reachable[right]
                reachable[token_id] = parts_reachable and self._stay_apart(
                    left, right, until=token_id
                )
            if reachable[token_id]:
                self._automaton.add_word(self.tokens[token_id][::-1], token_id)
        self._automaton.make_automaton()

        def find_longest_prefix(token: str) -> int | None:
            prefix_ids = (
                token_to_id.get(token[:end]) for end in range(len(token) - 1, 0, -1)
            )
            return next((p for p in prefix_ids if p is not None and reachable[p]), None)

        self._shorter = [find_longest_prefix(token) for token in self.tokens]
        self._lengths = [len(token) for token in self.tokens]
        # A full compatibility table would have billions of entries, so cache pairs on demand.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token IDs, equivalent to applying the merges in rank order."""
        # On the reversed word, the automaton reports tokens by start position, longest first.
        longest_match = dict(reversed(list(self._automaton.iter(word[::-1]))))
        lengths = self._lengths
        next_shorter = self._shorter
        is_compatible = self._compatible
        token_ids, reverse_pos = [], len(word) - 1
        candidate = longest_match.get(reverse_pos)
        while reverse_pos >= 0:
            if candidate is None:
                reverse_pos += lengths[token_ids[-1]]
                candidate = next_shorter[token_ids.pop()]
            elif token_ids and not is_compatible(token_ids[-1], candidate):
                candidate = next_shorter[candidate]
            else:
                token_ids.append(candidate)
                reverse_pos -= lengths[candidate]
                candidate = longest_match.get(reverse_pos)
        return token_ids

    def _stay_apart(self, left: int, right: int, until: float = _NO_MERGE_RANK) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes the tokens' merges in reverse rank order. At each step, the subtokens adjacent to the
        boundary must not merge before the merge just undone. On equal rank, the leftmost merge is
        applied first.
        """
        while self._merged.get((left, right), _NO_MERGE_RANK) >= until:
            max_id = max(left, right)
            if self._parts[max_id][0] == max_id:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False
