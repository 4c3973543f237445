import os

import numpy as np
import pandas as pd
import pytest

from mirrorkit.llm.packed_counts import Table, merge, read_records, records, row_keys, save_table


@pytest.mark.parametrize("size", [1, 7, 9, 5000])
def test_tables_find_what_they_hold(tmp_path, size):
    keys = np.unique(np.random.default_rng(size).integers(0, 1 << 62, size, np.uint64)) | np.uint64(1 << 62)
    values = np.stack([np.arange(len(keys)) % 300, np.arange(len(keys)) % 7], axis=1)
    save_table(str(tmp_path), "t", keys, values, 2)
    asked = np.concatenate((keys, keys + np.uint64(1 << 40), [np.uint64(1 << 62), np.uint64((1 << 63) - 1)]))
    known, rows = Table(str(tmp_path), "t", 2).find(asked)
    assert known.tolist() == np.flatnonzero(np.isin(asked, keys)).tolist()
    assert (rows == values[np.searchsorted(keys, asked[known])]).all()


def test_tables_keep_no_files_open(tmp_path):
    for i in range(5):
        save_table(str(tmp_path), f"t{i}", np.arange(i, 40 + i, dtype=np.uint64) << np.uint64(50), np.full((40, 2), i), 0)
    before = len(os.listdir("/proc/self/fd"))
    tables = [Table(str(tmp_path), f"t{i}", 0) for i in range(5)]
    assert len(os.listdir("/proc/self/fd")) == before
    assert [t.find(np.array([9 << 50], np.uint64))[1].tolist() for t in tables] == [[[i, i]] for i in range(5)]


@pytest.mark.parametrize(("told", "scale"), [(1, 1), (3, 1), (3, 1 << 40)])
def test_records_keep_sums_and_numbers(told, scale):
    random = np.random.default_rng(told)
    numbers = random.integers(0, 20, (4000, told)) * scale
    rows = np.concatenate((random.integers(0, 1 << 33, (4000, 2)), numbers), axis=1)
    parts = [merge(row_keys(part[:, -told:]), part, told) for part in np.array_split(rows, 3)]
    sent = [x for part in parts for x in [*records(iter([part]), lambda keys: keys >> np.uint64(63), told)]]
    found = {}
    for shard in (0, 1):
        keys, sums = read_records(pd.concat([x[x["shard"] == shard] for x in sent]), told)
        assert (keys == row_keys(sums[:, -told:])).all()
        found |= {tuple(row[2:]): tuple(row[:2]) for row in sums.tolist()}
    expected = {}
    for first, second, *number in rows.tolist():
        before = expected.get(tuple(number), (0, 0))
        expected[tuple(number)] = (before[0] + first, before[1] + second)
    assert found == expected
