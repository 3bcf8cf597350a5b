"""Keeping Python workers small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

In, Out = TypeVar("In"), TypeVar("Out")

#: The model that this process built last, by its function and arguments, and whether the current task asked for it.
_model: dict[tuple, object] = {}
_asked: set[bool] = set()


def one_model(build: Callable[..., Out]) -> Callable[..., Out]:
    """Remember what ``build`` returned last. A process keeps one model, whichever function built it."""
    @wraps(build)
    def get(*args) -> Out:
        _asked.add(True)
        key = (build.__module__, build.__qualname__, args)
        if key not in _model:
            _model.clear()
            _model[key] = build(*args)
        return _model[key]

    return get


def begin() -> None:
    """A new task has not asked for a model yet."""
    _asked.clear()


def give_back() -> None:
    """Give memory that is free, or held by a model that this task did without, back to the system."""
    if not _asked:
        _model.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def released(work: Callable[[Iterator[In]], Iterator[Out]]) -> Callable[[Iterator[In]], Iterator[Out]]:
    """The same work on batches, after which the worker gives the memory it freed back to the system.

    Spark keeps its workers for later tasks. Memory that their allocators hold
    on to would count against the executor while other stages run.
    """
    @wraps(work)
    def run(batches: Iterator[In]) -> Iterator[Out]:
        begin()
        yield from work(batches)
        give_back()

    return run
