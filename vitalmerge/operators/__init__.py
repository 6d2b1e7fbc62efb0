"""Generic DataFrame operators; column names are arguments, nothing here is domain specific."""

from . import dedup, graph, history, metrics

__all__ = ["dedup", "graph", "history", "metrics"]
