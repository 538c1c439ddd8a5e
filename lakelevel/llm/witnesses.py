"""An append-only Merkle tree that builds each leaf's witness (inclusion proof) incrementally.

Only the incomplete sibling group at each level is kept in memory. Each subtree in a group holds its
leaves' partial witnesses. Later siblings extend them, and a full group is hashed into a parent node.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

# One proof step per level: the concatenated sibling digests ``before`` and ``after`` the node on the path.
Witness = list[dict[str, str]]


class _Subtree(NamedTuple):
    digest: str
    step: dict[str, str]
    witnesses: list[Witness]


class MerkleAppender:
    """Merkle tree builder over hex digests. Each parent is the SHA-256 of ``arity`` consecutive nodes."""

    def __init__(self, arity: int):
        self._arity = arity
        self._open_runs: list[list[_Subtree]] = []

    def append(self, digest: str, witnesses: list[Witness], level: int = 0) -> None:
        """Append a node with the witnesses to track for its leaves. The witnesses are extended in place."""
        if level == len(self._open_runs):
            self._open_runs.append([])
        siblings = self._open_runs[level]
        for sibling in siblings:
            sibling.step["after"] += digest
        step = {"before": "".join(sibling.digest for sibling in siblings), "after": ""}
        for witness in witnesses:
            witness.append(step)
        siblings.append(_Subtree(digest, step, witnesses))
        if len(siblings) == self._arity:
            self._complete(level)

    def finish(self, min_height: int = 0) -> str:
        """Hash partial groups, even single nodes, into one root at ``min_height`` or above; return its digest."""
        level = 0
        while (
            level < max(min_height, len(self._open_runs) - 1)
            or len(self._open_runs[level]) > 1
        ):
            if self._open_runs[level]:
                self._complete(level)
            level += 1
        (root,) = self._open_runs[level]
        for witness in root.witnesses:
            witness.pop()
        return root.digest

    def _complete(self, level: int) -> None:
        children, self._open_runs[level] = self._open_runs[level], []
        parent_digest = sha256(
            "".join(node.digest for node in children).encode()
        ).hexdigest()
        self.append(
            parent_digest,
            [witness for node in children for witness in node.witnesses],
            level + 1,
        )
