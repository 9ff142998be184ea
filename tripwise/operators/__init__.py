"""Reusable table operators shared by the reports."""

from tripwise.operators.joins import broadcast_if_small, join_back

__all__ = [
    "broadcast_if_small",
    "join_back",
]
