"""Large objects that Python workers keep from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

_kept: list = []


def kept_between_tasks(build: Callable) -> Callable:
    """Make ``build`` remember its last result in each Python worker, until ``free_memory`` is called."""
    cached = lru_cache(maxsize=1)(build)
    _kept.append(cached)
    return cached


def free_memory() -> None:
    """Let go of what earlier steps kept in this worker.

    Spark hands idle workers on to later steps, and one that needs much memory itself has no
    use for the words that an encoder has learned.
    """
    for cached in _kept:
        cached.cache_clear()
