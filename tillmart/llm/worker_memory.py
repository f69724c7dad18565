"""Cache objects across tasks in a Python worker, and release unused memory.

Workers are long-lived, and each executor runs several of them.
"""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa

# Other stages of a job may run a few tasks on a worker before a cached object is needed again.
MAX_IDLE_TASKS = 16

_worker_cache: dict[tuple, object] = {}
_idle_task_counts: dict[tuple, int] = {}


def kept[T](factory: Callable[[str], T], argument: str) -> T:
    """Return ``factory(argument)``, cached on this worker for as long as tasks keep using it."""
    key = factory, argument
    if key not in _worker_cache:
        _worker_cache[key] = factory(argument)
    _idle_task_counts[key] = 0
    return _worker_cache[key]


def release_idle_memory() -> None:
    """After a task, evict idle cache entries and, if none remain, return free memory to the OS."""
    for key in list(_worker_cache):
        _idle_task_counts[key] += 1
        if _idle_task_counts[key] > MAX_IDLE_TASKS:
            del _worker_cache[key], _idle_task_counts[key]
    # Similar tasks are likely to follow, and would just fault the released pages back in.
    if _worker_cache:
        return
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
