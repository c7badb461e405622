"""One file read in ranges of any size, and as a stream while it grows, against a plain loop."""

import random

import pytest

from keyflow.sources.numbered_lines import drain_numbered_lines, read_numbered_lines

LINES = ["", "a\r", "﻿é 漢字", "x" * 300, "  \x0b", "last"]


def expected(data):
    lines, at = [], 0
    for number, line in enumerate(data.decode().removesuffix("\n").split("\n"), 1):
        lines.append((number, at, line))
        at += len(line.encode()) + 1
    return lines


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 20])
def test_ranges_do_not_change_a_line(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    data = "".join(rng.choice(LINES) + "\n" for _ in range(20 if range_bytes == 7 else 200)).encode()
    (tmp_path / "a file.txt").write_bytes(data)
    found = read_numbered_lines(spark, str(tmp_path / "a file.txt"), range_bytes).orderBy("line_no").collect()
    assert [tuple(r) for r in found] == expected(data)


def test_a_growing_file_is_numbered_on(spark, tmp_path):
    path, base = tmp_path / "log.txt", str(tmp_path / "job")
    path.write_bytes(b"one\ntwo\nthr")
    found = drain_numbered_lines(spark, str(path), base, 4)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, "one"), (2, 4, "two")]
    with open(path, "ab") as file:
        file.write(b"ee\n\nfive\n")
    found = drain_numbered_lines(spark, str(path), base, 4)
    assert sorted(tuple(r) for r in found.collect()) == expected(path.read_bytes())
