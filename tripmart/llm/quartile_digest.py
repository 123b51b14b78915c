"""Document fingerprints from quartiles of hashed byte triplets.

Each three neighbouring bytes of a text are hashed into one of 256 buckets.
The fingerprint says for each bucket in which quartile of all buckets its count
lies, and how long the text is.  Texts that share much of their content differ
in few buckets, however long they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
# The difference of two unrelated texts is about this large; likeness is 0 from here on.
FARTHEST = 320
LENGTH_WEIGHT = 4
CHUNK = 1 << 20


def fingerprint(text: str | None) -> str:
    """132 hexadecimal digits: a length class, and two bits for each bucket.

    The length class is the logarithm of the number of bytes in steps of a
    quarter.  NULL, empty and two-byte texts have no triplet: all buckets are 0.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at : at + CHUNK + 2].astype(np.uint32)
        mixed = (part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] | quartiles[:, 1] << 2 | quartiles[:, 2] << 4 | quartiles[:, 3] << 6
    return int(4 * np.log2(len(data) + 1)).to_bytes(2).hex() + packed.tobytes().hex()


def likeness_of(ours: list[str], theirs: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of each pair of fingerprints; 1 for equal ones.

    The difference is the sum of steps between quartiles plus 4 for each length
    class; it is bounded by ``FARTHEST``.
    """

    def read(prints: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(prints)), dtype=np.uint8).reshape(len(prints), -1)
        quartiles = np.stack([raw[:, 2:] >> s & 3 for s in (0, 2, 4, 6)], axis=2).astype(np.int16)
        return raw[:, 0].astype(np.int32) * 256 + raw[:, 1], quartiles.reshape(len(prints), -1)

    if not ours:
        return np.empty(0)
    (our_length, a), (their_length, b) = read(ours), read(theirs)
    difference = np.abs(a - b).sum(axis=1) + LENGTH_WEIGHT * np.abs(our_length - their_length)
    return 1 - np.minimum(difference, FARTHEST) / FARTHEST


@arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_py()) for t in texts], pa.string())


@arrow_udf(DoubleType())
def _likeness(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    known = [i for i, (a, b) in enumerate(zip(ours.is_valid().to_pylist(), theirs.is_valid().to_pylist())) if a and b]
    found = likeness_of(ours.take(pa.array(known, pa.int64())).to_pylist(), theirs.take(pa.array(known, pa.int64())).to_pylist())
    result: list[float | None] = [None] * len(ours)
    for i, x in zip(known, found.tolist()):
        result[i] = x
    return pa.array(result, pa.float64())


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text; equal texts have equal fingerprints."""
    return _fingerprints(text)


def likeness(ours: Column, theirs: Column) -> Column:
    """Likeness of two fingerprint columns; NULL where one is NULL."""
    return _likeness(ours, theirs)
