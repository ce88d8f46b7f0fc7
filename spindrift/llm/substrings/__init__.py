"""Byte-level substring deduplication across documents, using external suffix sorting."""

from spindrift.llm.substrings.dedup import ShardSettings, remove_repeated_substrings

__all__ = ["ShardSettings", "remove_repeated_substrings"]
