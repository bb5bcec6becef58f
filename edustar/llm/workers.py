"""Keeping Python workers small.

Spark keeps Python workers for later tasks, several for each core if stages
differ, and all of them count against the executor's memory. What a task has
freed stays with its worker unless it is handed back to the system.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def returns_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a generator that processes a task's batches hand freed memory back when it ends."""

    @functools.wraps(run)
    def wrapped(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return wrapped
