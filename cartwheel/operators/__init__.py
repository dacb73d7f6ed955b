"""Relational building blocks that stay correct and balanced under skew."""

from cartwheel.operators.relational import (
    consecutive_ids,
    count_below,
    count_earlier,
    split_into_ranges,
    top_k_per_group,
)

__all__ = ["consecutive_ids", "count_below", "count_earlier", "split_into_ranges", "top_k_per_group"]
