"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryFile

import numpy as np

_BLOCK_SIZE = 1 << 16
_EMPTY = -1


@dataclass(frozen=True)
class Workspace:
    """Allocates a task's arrays, spilling those with more than `memory_items` items to `folder`.

    If `folder` is None, all arrays stay in memory. Spill files are anonymous, so they are released
    with their arrays, even if the task crashes.
    """

    folder: str | None
    memory_items: int

    def zeros(self, size: int, dtype) -> np.ndarray:
        if size <= self.memory_items or self.folder is None:
            return np.zeros(size, dtype)
        Path(self.folder).mkdir(parents=True, exist_ok=True)
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def join(self, chunks: Iterator[np.ndarray], dtype) -> np.ndarray:
        """Concatenate `chunks` without holding them all in memory at once."""
        buffer, size = self.zeros(0, dtype), 0
        for chunk in chunks:
            if size + len(chunk) > len(buffer):
                resized = self.zeros(2 * (size + len(chunk)), dtype)
                resized[:size] = buffer[:size]
                buffer = resized
            buffer[size : size + len(chunk)] = chunk
            size += len(chunk)
        return buffer[:size]

    def blocks(self, size: int) -> list[slice]:
        """Return consecutive slices over `size` items, each small enough to process in memory."""
        step = min(self.memory_items, _BLOCK_SIZE)
        return [slice(start, min(start + step, size)) for start in range(0, size, step)]


class PagedQueue:
    """A monotone priority queue of non-negative integers; each priority below `size` is used once.

    Priorities are divided into pages, and only the current page is in memory. Items pushed to a
    later page are appended to that page's region of a spill file and read back when it becomes
    current. Each drained page overwrites its region, so `items` ends up in pop order.
    """

    def __init__(self, size: int, workspace: Workspace):
        self.items = workspace.zeros(size, np.int64)
        self._priorities = workspace.zeros(size, np.int32)
        self._page = workspace.memory_items
        self._ends = list(range(0, size + self._page, self._page))
        self._turn_to(0)

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Add items. `priorities` must be ascending, and none may have been popped already."""
        low = priorities.searchsorted(self._base + self._page)
        self._front[priorities[:low] - self._base] = items[:low]
        while low < len(priorities):
            page = int(priorities[low]) // self._page
            high = priorities.searchsorted((page + 1) * self._page)
            region = slice(self._ends[page], self._ends[page] + high - low)
            self._priorities[region], self.items[region] = (
                priorities[low:high],
                items[low:high],
            )
            self._ends[page], low = region.stop, high

    def drain(self) -> Iterator[np.ndarray]:
        """Pop items in batches, never past the first priority that has yet to be pushed."""
        lookahead = _BLOCK_SIZE
        while len(self._front):
            num_popped = 0
            while num_popped < len(self._front):
                window = self._front[num_popped : num_popped + lookahead]
                gap = int(window.argmin())
                num_ready = gap if window[gap] == _EMPTY else len(window)
                if not num_ready:
                    raise LookupError(
                        f"nothing was pushed with priority {self._base + num_popped}"
                    )
                num_popped = num_popped + num_ready
                lookahead = min(4 * num_ready + 256, _BLOCK_SIZE)
                yield window[:num_ready]
            self.items[self._base : self._base + num_popped] = self._front
            self._turn_to(self._base + self._page)

    def _turn_to(self, base: int) -> None:
        pending = slice(base, self._ends[base // self._page])
        self._base, self._front = base, np.full_like(
            self.items[base : base + self._page], _EMPTY
        )
        self._front[self._priorities[pending] - base] = self.items[pending]
