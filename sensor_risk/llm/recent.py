"""A bounded memory of results per distinct string, kept by each Python worker."""

from __future__ import annotations

import weakref
from typing import Iterable

import pyarrow as pa
from pyspark import TaskContext


def _stage() -> int | None:
    task = TaskContext.get()
    return task.stageId() if task else None


class Recent(dict):
    """A dict that drops entries not asked for while ``most`` others came in.

    Word frequencies are very uneven, so the common words stay and memory
    holds at most twice ``most`` entries however many distinct words pass.
    """

    def __init__(self, most: int = 300_000):
        super().__init__()
        self.most, self.older, self.stage = most, {}, _stage()
        _kept[id(self)] = self

    def __missing__(self, key):
        value = self[key] = self.older[key]
        return value

    def absent(self, keys: Iterable) -> set:
        """The distinct keys that neither part holds; starts a new part when this one is full."""
        self.stage = _stage()
        if len(self) > self.most:
            self.older = dict(self)
            self.clear()
        return {k for k in set(keys) if k not in self and k not in self.older}


_kept: weakref.WeakValueDictionary[int, Recent] = weakref.WeakValueDictionary()


def make_room() -> None:
    """Free what earlier stages left in this worker, for tasks that need their memory for other things.

    Spark uses a Python worker again for later stages, and the words it
    remembers would stay. What the running stage remembers is kept.
    """
    for known in list(_kept.values()):
        if known.stage != _stage():
            known.clear()
            known.older = {}
    pa.default_memory_pool().release_unused()
