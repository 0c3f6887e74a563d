"""Which tokens of a byte-pair vocabulary may stand next to each other.

Merging always joins the adjacent pair of lowest rank, leftmost first.  A token
sequence is what merging makes of a text exactly if every two neighbours, taken
alone, are left apart by merging.  So a text can be tokenized from left to
right: at each position exactly one token ends there that is compatible with
the token before it.
"""

from __future__ import annotations


class MergeRules:
    """Merge ranks by token text; single characters need no rank."""

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self._apart: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, -1) for a, b in zip(parts, parts[1:])]
            best = min((r for r in ranks if r >= 0), default=-1)
            if best < 0:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """True if merging ``left + right`` gives back these two tokens."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= 200_000:  # bounds the memory of a long-lived worker
                self._apart.clear()
            known = self._apart[left, right] = self.encode(left + right) == [left, right]
        return known
