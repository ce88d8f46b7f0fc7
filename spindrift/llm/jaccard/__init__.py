"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search on posting lists."""

from spindrift.llm.jaccard.join import jaccard_components, without_near_duplicates

__all__ = ["jaccard_components", "without_near_duplicates"]
