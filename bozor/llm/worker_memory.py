"""Memory of Python workers, which wait for further tasks once a task is done."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch, Result = TypeVar("Batch"), TypeVar("Result")


def returning_memory(run: Callable[[Iterator[Batch]], Iterator[Result]]) -> Callable[[Iterator[Batch]], Iterator[Result]]:
    """``run`` over a task's batches, with the space of batches it is done with given back to the machine.

    Arrow keeps freed space for its next batch. A waiting worker would hold it
    while the executor needs it for other stages.
    """

    @functools.wraps(run)
    def tidy(batches: Iterator[Batch]) -> Iterator[Result]:
        for result in run(batches):
            yield result
            del result
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return tidy
