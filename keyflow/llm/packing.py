"""Packing of documents into training sequences by linear grouping.

The plan depends only on how many pieces have each length, a table of at most
``capacity`` rows that the driver holds whatever the data:

1. Pieces longer than ``capacity / SMALL`` are sorted and cut into ``GROUPS``
   groups of equal size. Each counts as long as the longest of its group.
2. With so few sizes, sequences repeat: a configuration is the fullest set of
   sizes around the largest one left, used as often as the groups allow.
3. The real pieces take the places of their group, which frees some room.
4. Small pieces fill the rooms, the longest first, each where it fits best.

The places are then handed out by each piece's rank among those of its length.
Pieces stay in the partition where they were stored: a piece's rank is the
number of such pieces in earlier partitions and before it in its own. Only
counts are shuffled, never token ids.

Defined cases: a null or empty text is the end mark alone. Null ids and
repeated rows are packed like others. An empty table gives no pieces.
"""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.byte_bpe import tiktoken_encoding
from keyflow.llm.texts import id_and_text, id_field
from keyflow.session import materialize

END_ID = 0
SMALL = 8
GROUPS = 512
#: Documents whose ids a task holds at once.
DOCS_AT_ONCE = 500

Runs = deque[tuple[int, int]]  # (length, how many), the longest first


def token_pieces(
    docs: DataFrame, ranks: dict[bytes, int], capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and the end mark, cut to ``capacity``.

    ``ids`` has four bytes for each id, the lowest first. Only longer documents are cut, so that all
    their pieces but the first are full.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tiktoken_encoding(ranks)
        for batch in (b.slice(at, DOCS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encoder.encode_ordinary(text.as_py()) + [END_ID], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                    start = end
            if rows:
                types = [batch.column("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    return id_and_text(docs, id_col, text_col).mapInArrow(
        cut, f"{id_field(docs, id_col)}, piece int, start long, length long, ids binary"
    )


class Bins(NamedTuple):
    """``n`` sequences that hold the same lengths: ``items`` are (length, how many)."""

    n: int
    items: tuple[tuple[int, int], ...]
    room: int


def equal_groups(counts: dict[int, int], n_groups: int) -> dict[int, Runs]:
    """Pieces in groups of equal size, the longest first, by the longest length of each group.

    Pieces of one length stay together where they fill whole groups.
    """
    share = max(1, -(-sum(counts.values()) // n_groups))
    groups: dict[int, Runs] = {}
    top, filled = 0, share
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if filled == share:
                top, filled = length, 0
                groups.setdefault(top, deque())
            taken = min(left, share - filled)
            groups[top].append((length, taken))
            left, filled = left - taken, filled + taken
    return groups


def fullest(sizes: list[int], room: int) -> list[int]:
    """Sizes that fill ``room`` well: the largest while several fit, then the best pair."""
    chosen = []
    while (n := bisect.bisect_right(sizes, room)) and room > 3 * sizes[0] and sizes[n - 1] * 3 < room:
        chosen.append(sizes[n - 1])
        room -= sizes[n - 1]
    if not n:
        return chosen
    one = np.array(sizes[:n])
    fits = np.searchsorted(one, room - one, side="right")
    pair = one + np.where(fits > 0, one[fits - 1], 0)
    best = int(pair.argmax())
    return chosen + [sizes[best]] + ([sizes[fits[best] - 1]] if fits[best] else [])


def take(runs: Runs, n: int) -> Runs:
    """The ``n`` longest pieces of a group, removed from it."""
    taken: Runs = deque()
    while n:
        length, count = runs.popleft()
        taken.append((length, min(n, count)))
        if count > n:
            runs.appendleft((length, count - n))
        n -= taken[-1][1]
    return taken


def pack_large(counts: dict[int, int], capacity: int) -> list[Bins]:
    groups = equal_groups(counts, GROUPS)
    left = {size: sum(n for _, n in runs) for size, runs in groups.items()}
    sizes, bins = sorted(left), []
    while sizes:
        chosen = [sizes[-1], *fullest(sizes, capacity - sizes[-1])]
        while (short := [s for s in set(chosen) if chosen.count(s) > left[s]]) :
            chosen.remove(short[0])
        times = min(left[s] // chosen.count(s) for s in set(chosen))
        runs = [take(groups[s], times) for s in chosen]
        while times:  # the same configuration, cut where a real length changes
            n = min(r[0][1] for r in runs)
            items = tuple((take(r, n)[0][0], 1) for r in runs)
            bins.append(Bins(n, items, capacity - sum(length for length, _ in items)))
            times -= n
        for s in chosen:
            left[s] = sum(n for _, n in groups[s])
        sizes = [s for s in sizes if left[s]]
    return bins


def fill_small(bins: list[Bins], counts: dict[int, int], capacity: int) -> list[Bins]:
    by_room: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    for b in bins:
        by_room[b.room].append(b)
    for length in sorted(counts, reverse=True):
        left, room = counts[length], length
        while left:
            while room < capacity and not by_room[room]:
                room += 1
            each = room // length
            b = by_room[room].pop() if by_room[room] else Bins(-(-left // each), (), capacity)
            whole = min(b.n, left // each)
            parts = [(whole, each), (1, left - whole * each)] if whole < b.n else [(whole, each)]
            rest = b.n
            for n, k in parts:
                if n and k:
                    by_room[room - k * length].append(Bins(n, (*b.items, (length, k)), room - k * length))
                    left, rest = left - n * k, rest - n
            if rest:
                by_room[room].append(b._replace(n=rest))
    return [b for same in by_room for b in same]


def plan_places(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, pieces per sequence, sequence, offset).

    From its first rank on, each row fills one sequence after another.
    """
    large = {length: n for length, n in counts.items() if length * SMALL > capacity}
    small = {length: n for length, n in counts.items() if length not in large}
    rank = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for b in fill_small(pack_large(large, capacity), small, capacity):
        offset = 0
        for length, k in b.items:
            rows.append((length, rank[length], k, sequence, offset))
            rank[length] += b.n * k
            offset += length * k
        sequence += b.n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def places_among_equals(keys: np.ndarray, seen: dict[int, int]) -> np.ndarray:
    """How often each key came before, in ``seen`` or earlier in ``keys``. Counts them into ``seen``."""
    order = np.argsort(keys, kind="stable")
    found, first, n = np.unique(keys[order], return_index=True, return_counts=True)
    earlier = [seen.get(key, 0) for key in found.tolist()]
    seen.update(zip(found.tolist(), (earlier + n).tolist()))
    places = np.empty(len(keys), np.int64)
    places[order] = np.arange(len(keys)) + np.repeat(np.array(earlier, np.int64) - first, n)
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with all their columns, ``sequence_id`` and ``offset``. Needs the column ``length``."""
    columns = pieces.columns
    pieces = materialize(pieces.withColumn("_part", F.spark_partition_id()))
    counts = materialize(pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("n")))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_places(lengths, capacity)
    first = places[:, 0] << 40 | places[:, 1]
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    by_part = before.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("_before"))

    def placed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        seen: dict[int, int] = {}
        for length, before in batches:
            length = length.to_numpy(zero_copy_only=False)
            start = length << 40 | before.to_numpy(zero_copy_only=False)
            key = start + places_among_equals(start, seen)
            _, first_rank, each, sequence, offset = places[np.searchsorted(first, key, side="right") - 1].T
            nth = key - (length << 40) - first_rank
            yield pa.StructArray.from_arrays(
                [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], ["sequence_id", "offset"]
            )

    place_of = F.arrow_udf(placed, "sequence_id long, offset long").asNondeterministic()
    # A broadcast join leaves every partition whole, and the count in it goes on from batch to batch.
    return (
        pieces.join(F.broadcast(by_part), "_part")
        .withColumn("_place", place_of("length", F.col("_before")[F.col("length")]))
        .select(*columns, "_place.sequence_id", "_place.offset")
    )
