"""Near-duplicate embedding detection using range search on a RobustPrune graph."""

from spindrift.llm.embedding_dedup.links import GraphSettings, near_duplicate_vectors

__all__ = ["GraphSettings", "near_duplicate_vectors"]
