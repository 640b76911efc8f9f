"""Token ids of texts put together from those of their distinct pieces.

Texts repeat most of the stretches between their spaces, so a tokenizer only
sees each distinct one and the ids of the texts are gathered from them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose ids a Python worker keeps at hand.
KEPT = 400_000


def lasting(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once for each Python worker: Spark gives a
    worker many tasks, and each task brings its own copy of this package."""
    store = sys.modules.setdefault("_adresponse_worker", ModuleType("_adresponse_worker"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def split_at_spaces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct stretches between spaces, the number of each stretch in
    all texts in order, and how many there are per text. A null is empty."""
    pieces = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = pieces.flatten().dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), pc.list_value_length(pieces).to_numpy()


def gather(ids: list[bytes], codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in order, and how many there are per text, where
    ``ids`` has those of each piece as 32-bit integers."""
    values = np.frombuffer(b"".join(ids), "<i4")
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts, sizes = (np.cumsum(lengths) - lengths)[codes], lengths[codes]
    ends = np.cumsum(sizes)
    out = values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    reached = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    return out, np.diff(reached)


def id_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
