"""What a Python worker remembers between tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa

_held: dict = {}


def remembered(key, make: Callable):
    """The value that ``make`` gave for ``key`` in this worker process, kept until another key is asked for.

    Spark reuses its workers from job to job. Keeping one operator's tables at a time bounds their
    memory when a session runs several operators in turn.
    """
    if key not in _held:
        _held.clear()
        give_back()
        _held[key] = make()
    return _held[key]


def give_back() -> None:
    """Return to the system what Arrow and the C library keep of batches that are done with, about 100 MB a worker."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call; others return memory by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)
