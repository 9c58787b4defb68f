"""Reusable relational building blocks."""

from ledgerlens.operators.ranking import top_k, top_k_per_group, rank_within
from ledgerlens.operators.keyed import count_by, keep_rows, last_per_key

__all__ = ["top_k", "top_k_per_group", "rank_within", "last_per_key", "count_by", "keep_rows"]
