"""Exact top-k inner product search, using branch and bound on one ball tree per shard."""

from spindrift.llm.search.top_k import top_k_by_inner_product

__all__ = ["top_k_by_inner_product"]
