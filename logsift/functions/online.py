"""One miner that tags lines as they come, with a bounded number of clusters."""

from __future__ import annotations

import pickle
from collections import OrderedDict

from logsift.config import WILDCARD, MiningConfig
from logsift.functions.drain import Clusterer


class OnlineMiner:
    """Gives each line its template as of its arrival.

    The miner holds ``max_clusters`` clusters over all its blocks and forgets the
    one that was matched least recently.  Its state can be saved and loaded.
    """

    def __init__(self, config: MiningConfig):
        self.config = config
        # The template of every cluster, least recently matched first.
        self.recent: OrderedDict[tuple, str | None] = OrderedDict()
        self.leads: dict[int, set[str]] = {}
        self.clusterers: dict[tuple, Clusterer] = {}

    def _block(self, tokens: list[str]) -> tuple[int, str]:
        lead = " ".join(WILDCARD if any("0" <= ch <= "9" for ch in t) else t for t in tokens[:self.config.lead_tokens])
        seen = self.leads.setdefault(len(tokens), set())
        if lead not in seen:
            # The first max_children - 1 leads seen keep their own branch.
            if lead != WILDCARD and len(seen - {WILDCARD}) >= self.config.max_children - 1:
                lead = WILDCARD
            seen.add(lead)
        return len(tokens), lead

    def tag(self, signatures: list[str | None]) -> list[str | None]:
        """Templates of the next lines; blank and null ones stay as they are."""
        lists = [signature.split(" ") if signature else None for signature in signatures]
        blocks = [self._block(tokens) if tokens else None for tokens in lists]
        by_block: dict[tuple, list] = {}
        for block, tokens in zip(blocks, lists):
            if tokens:
                by_block.setdefault(block, []).append(tokens)
        encoded = {}
        for block, members in by_block.items():
            if block not in self.clusterers:
                self.clusterers[block] = Clusterer(block[0], self.config.sim_th, self.config.similarity)
            encoded[block] = iter(self.clusterers[block].encode(members))
        return [self._tag_one(block, next(encoded[block])) if block else signature
                for block, signature in zip(blocks, signatures)]

    def _tag_one(self, block: tuple, ids) -> str:
        clusterer = self.clusterers[block]
        before = clusterer.changes
        cluster = clusterer.add(ids)
        template = self.recent.get((block, cluster))
        if template is None or clusterer.changes > before:
            template = self.recent[block, cluster] = clusterer.template(cluster)
        self.recent.move_to_end((block, cluster))
        if len(self.recent) > self.config.max_clusters:
            (old_block, old), _ = self.recent.popitem(last=False)
            self.clusterers[old_block].drop(old)
        return template

    def save(self) -> bytes:
        self.clusterers = {block: c for block, c in self.clusterers.items() if c.active.any()}
        for clusterer in self.clusterers.values():
            clusterer.encode([])  # drops words that no template holds
        return pickle.dumps(self)

    @staticmethod
    def load(state: bytes) -> OnlineMiner:
        return pickle.loads(state)
