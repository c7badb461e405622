"""The best documents for each of a set of items, ranked by the words they share.

The score is a length-normalised sum over an item's terms, in whole numbers, so
equal documents have equal scores on every machine (see ``impacts``).

Terms and documents span a grid whose cells hold what a term adds to a
document's score before its weight. The documents are taken in ranges, and each
range becomes a K2-treap: a quadtree over the grid in which a node has one bit
for each quadrant that isn't empty, and the largest value inside it. An item is
a set of grid rows. Its paths go down the tree together, one node for each row,
all over the same stretch of documents; the weighted sum of their maxima bounds
every score in that stretch. Stretches with the highest bounds are opened first,
and those that can't reach the best scores found so far never are. A task keeps
the best scores from range to range.

Texts are read once for each block of items, at most ``ITEMS`` of them or ``ITEM_TERMS``
terms. What goes on from there is counts; only a task's best documents leave it.

Defined cases: a null or empty text has no terms and is never found, and an item
without terms finds nothing. Rows of the items that repeat both id and text are
one item. Equal scores rank by document id, null ids last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from keyflow.llm.texts import id_and_text
from keyflow.session import materialize

#: Most items, and most terms of theirs, that are searched in one pass.
ITEMS = 1000
ITEM_TERMS = 1 << 20
#: A range of documents is full with so many documents or cells.
RANGE_DOCUMENTS = 1 << 14
RANGE_CELLS = 1 << 20
#: Stretches of documents that are opened together.
TOGETHER = 256

#: Lower-cases A-Z and turns every other ASCII byte that isn't a letter or digit into a space.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: The place of a quadrant's node among its siblings, by quadrant and the parent's bits, or -1 if it's empty.
PLACE = np.array([[(bits & ((1 << q) - 1)).bit_count() if bits >> q & 1 else -1 for bits in range(16)] for q in range(4)], np.int8)


def terms_of(text: str | bytes | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(FOLDED).split()


def impacts(counts: np.ndarray, lengths: np.ndarray, n_documents: int, n_terms: int) -> np.ndarray:
    """What a term that occurs ``counts`` times adds to a document of ``lengths`` terms, in millionths of its weight."""
    norm = 100 - 25 + 25 * lengths * n_documents // n_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * norm)


def term_weight(n_documents: int, n_holding: int) -> int:
    """The rarer a term, the more it weighs."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_holding + 1)))


class Level(NamedTuple):
    """The nodes of one level of a treap, and one more that stands for empty quadrants."""

    quadrants: np.ndarray
    first_child: np.ndarray
    maxima: np.ndarray


def spread_bits(x: np.ndarray) -> np.ndarray:
    """Puts a zero before every bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x.astype(np.int64)


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> list[Level]:
    """The levels of a treap over at least one cell, from the root down."""
    places = spread_bits(rows) << 1 | spread_bits(columns)
    order = np.argsort(places)
    places, maxima = places[order], values[order].astype(np.float64)
    none = np.zeros(1, np.int64)
    levels = [Level(np.zeros(len(places) + 1, np.uint8), np.zeros(len(places) + 1, np.int64), np.append(maxima, 0))]
    for _ in range(max(int(rows.max()), int(columns.max())).bit_length()):
        parents = places >> 2
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        quadrants = np.bitwise_or.reduceat(np.left_shift(1, places & 3), first)
        maxima, places = np.maximum.reduceat(maxima, first), parents[first]
        levels.append(Level(np.append(quadrants, none).astype(np.uint8), np.append(first, none), np.append(maxima, 0)))
    return levels[::-1]


class Best:
    """The ``k`` highest-scoring documents of an item so far."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.found: list[tuple[int, bool, object]] = []

    @property
    def least(self) -> int:
        """The score that a document needs to matter."""
        return -self.found[-1][0] if len(self.found) == self.k else 1

    def add(self, scores: np.ndarray, ids: Iterable) -> None:
        new = [(-int(score), i is None, i if i is not None else 0) for score, i in zip(scores, ids)]
        self.found = sorted(self.found + new)[: self.k]


def search_treap(levels: list[Level], rows: np.ndarray, weights: np.ndarray, ids: list, id_order: np.ndarray, best: Best) -> None:
    """Adds the documents of one range that belong to an item's best.

    ``ids`` are the documents by column, ``id_order`` the rank of each among them.
    """
    height = len(levels) - 1

    def open_stretches(depth: int, stretches: np.ndarray, nodes: np.ndarray, bounds: np.ndarray) -> None:
        if depth == height:
            top = np.lexsort((id_order[stretches], -bounds))[: best.k]
            best.add(bounds[top], [ids[c] for c in stretches[top]])
            return
        level, below = levels[depth], levels[depth + 1]
        lower_half = (rows >> (height - 1 - depth) & 1)[:, None] * 2
        order = np.argsort(-bounds, kind="stable")
        for at in range(0, len(order), TOGETHER):
            chosen = order[at : at + TOGETHER]
            chosen = chosen[bounds[chosen] >= best.least]
            if not len(chosen):
                return
            opened = nodes[:, chosen]
            quadrants, first = level.quadrants[opened], level.first_child[opened]
            halves = []
            for half in (0, 1):
                place = PLACE[lower_half + half, quadrants]
                halves.append(np.where(place < 0, len(below.maxima) - 1, first + place))
            children = np.concatenate(halves, axis=1)
            limits = weights @ below.maxima[children]
            able = np.flatnonzero(limits >= best.least)
            if len(able):
                parts = np.concatenate([2 * stretches[chosen], 2 * stretches[chosen] + 1])
                open_stretches(depth + 1, parts[able], children[:, able], limits[able])

    # Rows beyond the grid would wrap around to others.
    inside = rows < 1 << height
    rows, weights = rows[inside], weights[inside]
    if len(rows):
        root = np.zeros((len(rows), 1), np.int64)
        open_stretches(0, np.zeros(1, np.int64), root, weights @ levels[0].maxima[root])


def count_terms(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """Ranges of documents with how often each holds the terms in ``rows``.

    ``ids``: the documents with terms; ``lengths``: their numbers of terms;
    ``held``: how many of the given terms each holds; ``rows``, ``counts``:
    these terms and their occurrences. All but ``ids`` are packed numbers.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = StructType([StructField("ids", ArrayType(id_type)), StructField("n_terms", LongType())])
    for name in ("lengths", "held", "rows", "counts"):
        schema.add(name, "binary")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, held, found = [], [], [], []
        n_cells = 0

        def closed(id_type: pa.DataType) -> pa.RecordBatch:
            cells = np.concatenate(found) if found else np.zeros((0, 2), np.int32)
            packed = [np.array(lengths, np.int64), np.array(held, np.int32), cells[:, 0], cells[:, 1]]
            columns = [pa.array([ids], pa.list_(id_type)), pa.array([sum(lengths)])]
            return pa.RecordBatch.from_arrays(columns + [pa.array([p.tobytes()]) for p in packed], schema.names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                terms = terms_of(text.as_buffer().to_pybytes())
                if not terms:
                    continue
                cells = Counter(filter(None, map(rows.get, terms)))
                ids.append(doc_id)
                lengths.append(len(terms))
                held.append(len(cells))
                if cells:
                    found.append(np.array(list(cells.items()), np.int32))
                n_cells += len(cells)
                if len(ids) == RANGE_DOCUMENTS or n_cells >= RANGE_CELLS:
                    yield closed(batch.column("doc_id").type)
                    ids, lengths, held, found = [], [], [], []
                    n_cells = 0
            last_type = batch.column("doc_id").type
        if ids:
            yield closed(last_type)

    return docs.select("doc_id", "text").mapInArrow(counted, schema)


def holding_documents(ranges: DataFrame) -> dict[int, int]:
    """How many documents hold each term, for the terms of one block of items."""

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for rows in batch.column("rows").to_pylist():
                total.update(dict(zip(*(x.tolist() for x in np.unique(np.frombuffer(rows, np.int32), return_counts=True)))))
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(total), pa.int32()), "n": pa.array(list(total.values()), pa.int64())})

    counts = ranges.select("rows").mapInArrow(summed, "row int, n long").groupBy("row").agg(F.sum("n").alias("n"))
    return {r["row"]: r["n"] for r in counts.collect()}


def search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """``item, doc_id, score``: the best ``k`` documents of every task for items by their place in the list."""
    item_terms = [Counter(terms_of(item["text"])) for item in items]
    # Row 0 stays free, so that a row is never false.
    rows = {term: row for row, term in enumerate(sorted(set().union(*item_terms)), 1)}
    ranges = materialize(count_terms(docs, rows))
    n_documents, n_terms = ranges.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = holding_documents(ranges)
    # Terms that as many documents hold lie side by side, so that a node's maximum fits all its rows.
    near = {row: place for place, row in enumerate(sorted(holding, key=lambda row: (-holding[row], row)))}
    place_of = np.full(len(rows) + 1, -1, np.int64)
    place_of[list(near)] = list(near.values())
    paths = []
    for terms in item_terms:
        held = [(near[rows[t]], n * term_weight(n_documents, holding[rows[t]])) for t, n in terms.items() if rows[t] in near]
        paths.append((np.array([p for p, _ in held], np.int64), np.array([w for _, w in held], np.float64)))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in paths]
        id_type = None
        for batch in batches:
            id_type = batch.column("ids").type.value_type
            for part in batch.to_pylist():
                lengths, counts = np.frombuffer(part["lengths"], np.int64), np.frombuffer(part["counts"], np.int32).astype(np.int64)
                if not len(counts):
                    continue
                # Documents of like length lie side by side for the same reason.
                by_length = np.argsort(lengths, kind="stable")
                column_of = np.empty_like(by_length)
                column_of[by_length] = np.arange(len(by_length))
                owner = np.repeat(np.arange(len(lengths)), np.frombuffer(part["held"], np.int32))
                values = impacts(counts, lengths[owner], n_documents, n_terms)
                levels = build_treap(place_of[np.frombuffer(part["rows"], np.int32)], column_of[owner], values)
                ids = [part["ids"][d] for d in by_length]
                id_order = np.empty(len(ids), np.int64)
                id_order[sorted(range(len(ids)), key=lambda c: (ids[c] is None, ids[c] if ids[c] is not None else 0))] = np.arange(len(ids))
                for (item_rows, weights), found in zip(paths, best):
                    search_treap(levels, item_rows, weights, ids, id_order, found)
        rows = [(item, None if missing else i, -score) for item, found in enumerate(best) for score, missing, i in found.found]
        if rows:
            item, doc_id, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc_id, id_type), pa.array(score, pa.int64())], names)

    schema = StructType().add("item", "integer").add("doc_id", docs.schema["doc_id"].dataType).add("score", "long")
    names = schema.names
    return ranges.mapInArrow(searched, schema)


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, n_terms = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        n_terms += len(terms_of(item["text"]))
        if len(block) == ITEMS or n_terms >= ITEM_TERMS:
            yield block
            block, n_terms = [], 0
    if block:
        yield block


def search(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` highest-scoring documents, the best at rank 1."""
    texts = id_and_text(docs, id_col, text_col)
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = docs.sparkSession.createDataFrame(
        [], StructType().add("item_id", items.schema["item_id"].dataType).add("rank", "integer").add("doc_id", texts.schema["doc_id"].dataType).add("score", "long")
    )
    for block in item_blocks(items):
        ranked = search_block(texts, block, k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(
            [(n, item["item_id"]) for n, item in enumerate(block)], StructType().add("item", "integer").add("item_id", items.schema["item_id"].dataType)
        )
        found = found.unionAll(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))  # at most ITEMS rows
    return found
