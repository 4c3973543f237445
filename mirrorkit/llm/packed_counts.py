"""Counting many distinct 64-bit keys with small shuffles.

Tasks add up what they see in sorted NumPy arrays and send each shard one
compressed record instead of a row per key; Spark moves and groups the
records, and one task per shard merges them. Keys made of several numbers
travel as these numbers, in order, which takes a few bytes each. Array files
are written under a temporary name and renamed, so a repeated task replaces
its file whole.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

RECORD = "shard bigint, columns array<binary>"
NUMBERS_AT_ONCE = 1 << 23
#: Keys in one bucket of a table, on average at most.
BUCKET = 16
#: Arrays start at multiples of so many bytes in their file.
ALIGNED = 64
#: An odd number, whose powers tell apart the places in a row.
BASE = np.uint64(0x9E3779B97F4A7C15)


def row_keys(rows: np.ndarray) -> np.ndarray:
    """A hash for each row of whole numbers."""
    keys = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        mixed = (column.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        keys = keys * BASE + (mixed ^ mixed >> np.uint64(29))
    return keys


def merge(keys: np.ndarray, sums: np.ndarray, told: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and add the rows of ``sums`` that share one.

    The last ``told`` columns tell what the key stands for and stay as they are.
    """
    if not keys.size:
        return keys, sums
    order = np.argsort(keys)
    keys, sums = keys[order], sums[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    added = np.stack([np.add.reduceat(column, starts) for column in sums.T[: sums.shape[1] - told]], axis=1)
    return keys[starts], np.concatenate((added, sums[starts, sums.shape[1] - told :]), axis=1) if told else added


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest needs, compressed; their number of bytes comes first."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8 or 1
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : data[0]] = planes.T
    return values.view(np.uint64).ravel()


def records(
    parts: Iterator[tuple[np.ndarray, np.ndarray]], shard_of: Callable[[np.ndarray], np.ndarray], told: int = 0
) -> Iterator[pd.DataFrame]:
    """Add up ``(keys, sums)`` parts and emit records per shard, holding a bounded number of numbers."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += part[0].size + part[1].size
        if size >= NUMBERS_AT_ONCE:
            held = [merged := _join(held, told)]
            size = merged[0].size + merged[1].size
            if size >= NUMBERS_AT_ONCE // 2:
                yield _by_shard(*merged, shard_of, told)
                held, size = [], 0
    if held:
        yield _by_shard(*_join(held, told), shard_of, told)


def _join(parts: list[tuple[np.ndarray, np.ndarray]], told: int) -> tuple[np.ndarray, np.ndarray]:
    return merge(np.concatenate([k for k, _ in parts]), np.concatenate([s for _, s in parts]), told)


def _by_shard(keys: np.ndarray, sums: np.ndarray, shard_of, told: int) -> pd.DataFrame:
    shards = shard_of(keys).astype(np.int64)
    order = np.argsort(shards, kind="stable")
    found, starts = np.unique(shards[order], return_index=True)
    rows = []
    for shard, at in zip(found, np.split(order, starts[1:])):
        columns = list(sums[at].T)
        if told:
            columns = columns[-told:] + columns[:-told]
            second = columns[1] if told > 1 else np.zeros(1, np.int64)
            by_numbers = np.argsort(columns[0] << int(second.max()).bit_length() | second)
            columns = [column[by_numbers] for column in columns]
        else:
            columns.insert(0, keys[at])
        columns[0] = np.diff(columns[0].view(np.uint64), prepend=np.uint64(0))
        rows.append((int(shard), [pack(column) for column in columns]))
    return pd.DataFrame(rows, columns=["shard", "columns"])


def read_records(group: pd.DataFrame, told: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The merged keys and sums of one shard's records; with ``told``, keys are those of the last columns."""
    keys, sums = [], []
    for packed in group["columns"]:
        first, *rest = map(unpack, packed)
        first = np.cumsum(first, dtype=np.uint64)
        rows = np.stack([*rest[max(told - 1, 0) :], *([first, *rest[: told - 1]] if told else [])], axis=1).view(np.int64)
        keys.append(row_keys(rows[:, -told:]) if told else first)
        sums.append(rows)
    return merge(np.concatenate(keys), np.concatenate(sums), told)


def save(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other into a file."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        for values in arrays:
            file.write(bytes(-file.tell() % ALIGNED))
            np.save(file, np.ascontiguousarray(values))
    os.replace(part, f"{folder}/{name}.npy")


def load(folder: str, name: str) -> list[np.ndarray]:
    """A file's arrays, mapped into memory.

    The file is closed again and the map lasts as long as the arrays, so that
    a process can hold more of them than it may keep files open.
    """
    arrays = []
    with pa.memory_map(f"{folder}/{name}.npy") as file:
        data = file.read_buffer()
        end = 0
        while end < data.size:
            file.seek(end + -end % ALIGNED)
            np.lib.format.read_magic(file)
            shape, _, kind = np.lib.format.read_array_header_1_0(file)
            arrays.append(np.ndarray(shape, kind, data, file.tell()))
            end = file.tell() + arrays[-1].nbytes
    return arrays


def save_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray, known_bits: int) -> None:
    """Store rows of numbers by sorted, distinct keys that agree in their first ``known_bits`` bits.

    A key's next bits number its bucket and 32 more are kept, so another key
    is taken for one of the table's about once in 250 million times. Rows of
    values repeat a lot and are stored once each.
    """
    bits = (len(keys) // BUCKET).bit_length()
    keys = keys << np.uint64(known_bits)
    starts = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else [0]
    codes, distinct = pd.factorize(row_keys(values))
    first = np.empty(len(distinct), np.int64)
    first[codes] = np.arange(len(codes))
    save(
        folder,
        name,
        np.append(starts, len(keys)).astype(np.min_scalar_type(len(keys))),
        (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32),
        codes.astype(np.min_scalar_type(len(first) - 1)),
        values[first],
    )


class Table:
    """A stored table, mapped into memory."""

    def __init__(self, folder: str, name: str, known_bits: int) -> None:
        self.known_bits = known_bits
        self.starts, self.rests, self.codes, self.rows = load(folder, name)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys the table has, and their rows."""
        bits = (len(self.starts) - 1).bit_length() - 1
        keys = keys << np.uint64(self.known_bits)
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        rests = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        low, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        last = len(self.rests) - 1
        for step in (1 << bit for bit in reversed(range(int((end - low).max(initial=0)).bit_length()))):
            further = low + step
            low = np.where((further <= end) & (self.rests[np.minimum(further - 1, last)] < rests), further, low)
        known = np.flatnonzero(low < end)
        known = known[self.rests[low[known]] == rests[known]]
        return known, self.rows[self.codes[low[known]]]
