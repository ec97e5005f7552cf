"""Bounded memory in Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import contextlib
import ctypes
import gc
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module's code, so executors need pyarrow only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Characters (or bytes) that tasks work on at a time.
CHARS_AT_A_TIME = 1_500_000


def in_parts(texts: Sequence) -> Iterator[list]:
    """The texts in order, in lists of bounded size; a longer text has a list of its own.

    Iterator UDFs can give back each part's results at once, so that a task
    never holds those of a whole batch.
    """
    start = 0
    while start < len(texts):
        end, chars = start, 0
        while end < len(texts) and (end == start or chars + len(texts[end]) <= CHARS_AT_A_TIME):
            chars += len(texts[end])
            end += 1
        yield list(texts[start:end])
        start = end


@contextlib.contextmanager
def tidy_worker(collect: bool = True) -> Iterator[None]:
    """Returns the memory that a task has freed to the system when the task ends.

    With ``collect=False`` garbage collection rests meanwhile, for tasks that
    make millions of strings and no reference cycles.
    """
    if not collect:
        gc.disable()
    try:
        yield
    finally:
        gc.enable()
        gc.collect()
        pa.default_memory_pool().release_unused()
        with contextlib.suppress(OSError, AttributeError):  # only glibc has it
            ctypes.CDLL(None).malloc_trim(0)
