"""Reading Arrow batches of texts in little memory.

Python workers live on from one stage to the next, and so does what their memory
pool keeps of batches that are long done. Beside an executor's JVM that adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Texts that exist as Python strings at a time.
AT_ONCE = 256


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of AT_ONCE; freed memory goes back to the system first."""
    pa.default_memory_pool().release_unused()
    for low in range(0, len(texts), AT_ONCE):
        yield texts[low : low + AT_ONCE]


def one_by_one(texts: pa.Array) -> Iterator[str | None]:
    """The texts as Python strings, of which few exist at a time."""
    for part in slices(texts):
        yield from part.to_pylist()
