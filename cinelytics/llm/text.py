"""Reading document texts inside tasks, in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Derived arrays (hashes, token ids) are several times a text's size, so tasks
# work on slices of about this many bytes of text, whatever Arrow's batch size is.
SLICE_BYTES = 1_000_000

# Hands freed memory back to the system, where the C library can (glibc).
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


# What the tasks of one stage share in this Python worker.
_shared: dict[Any, Any] = {}


def _forget_other_stages() -> None:
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if _shared.get("stage") != stage:
        _shared.clear()
        _shared["stage"] = stage


def once_per_stage(make: Callable, *args: Any) -> Any:
    """`make(*args)`, made once for all tasks of a stage that run in this worker and dropped when it turns to another."""
    _forget_other_stages()
    if (make, args) not in _shared:
        _shared[make, args] = make(*args)
    return _shared[make, args]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `SLICE_BYTES` of text, one row at least."""
    _forget_other_stages()
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        begin, held = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if held and held + n > SLICE_BYTES:
                yield batch.slice(begin, i - begin)
                begin, held = i, 0
            held += n
        if begin < batch.num_rows:
            yield batch.slice(begin)
        # Freed memory would be kept for later, and a Python worker lives through many tasks.
        pa.default_memory_pool().release_unused()
        _trim(0)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """The text's words, split at ASCII white space, with A-Z in lower case."""
    return text.lower().split()
