"""Near duplicates by SimHash, found through a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint: a bit is set when over half of the hashes
of its word shingles have it. Texts whose fingerprints differ in at most
``distance`` bits are linked, and linked texts form components.

1. Fingerprints are made where the text is read; only ids and fingerprints go on.
   Equal fingerprints become one row, however many documents share it.
2. The distinct fingerprints are cut into ranges of Gray rank with equal counts.
   Each range is a top node of the index: the bits that all its fingerprints
   share. There are at most ``MAX_RANGES`` of them, so the driver can hold them.
3. Each fingerprint is sent, as a query, to the ranges that the top nodes cannot
   rule out, and each range searches its part of the index. Large ranges take
   their queries in several groups. A group returns one link per linked
   fingerprint, to the smallest of its local component, never all pairs.
4. Components of the links are joined up across ranges by repeated minimum
   labels, with a checkpoint after each round.

Defined cases: a text with fewer words than a shingle is one shingle; a text
without words has fingerprint zero and is linked like any other. A null id
never names a component unless all its ids are null. Repeated rows stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.gray_index import GrayIndex, gray_rank, linked_groups
from keyflow.llm.texts import id_and_text, id_field
from keyflow.session import materialize

SEED = 42
#: Fingerprints in one range of the index, about, until there are ``MAX_RANGES``.
RANGE_SIZE = 1 << 18
MAX_RANGES = 4096
#: Groups that share the queries of a range, at least, so that few ranges still use many cores.
MIN_GROUPS = 4
TO_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Shingle hashes whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text, A-Z taken as a-z."""
    words = text.translate(TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, code``: the fingerprint of every document as a signed 64-bit integer."""

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_buffer().to_pybytes(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.int64())], ["doc_id", "code"])

    return id_and_text(docs, id_col, text_col).mapInArrow(coded, f"{id_field(docs, id_col)}, code long")


def _with_rank(codes: DataFrame) -> DataFrame:
    """Adds the Gray rank, shifted so that signed order is rank order."""
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        codes = codes.withColumn("rank", rank)
        rank = F.col("rank")
    return codes.withColumn("rank", F.col("rank").bitwiseXOR(F.lit(-(1 << 63))))


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """``code, other``: links between distinct codes at most ``distance`` bits apart.

    ``codes`` has one row per distinct ``code``. Linked codes are connected by
    the returned links, though not every pair is listed.
    """
    n = codes.count()
    n_ranges = min(MAX_RANGES, max(1, math.ceil(n / RANGE_SIZE)))
    shares = [k / n_ranges for k in range(n_ranges)]
    quantiles = _with_rank(codes).select(F.percentile_approx("rank", shares, 10 * MAX_RANGES).alias("cuts")).first()
    cuts = np.unique(np.array(quantiles["cuts"] or [0], np.int64))[1:]

    def range_of(unsigned: np.ndarray) -> np.ndarray:
        return np.searchsorted(cuts, (gray_rank(unsigned) ^ np.uint64(1 << 63)).view(np.int64), side="right")

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("code").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(range_of(code.view(np.uint64)))], ["code", "range"])

    top = (
        codes.mapInArrow(placed, "code long, range long")
        .groupBy("range")
        .agg(F.bit_and("code").alias("low"), F.bit_or("code").alias("high"))
        .toPandas()
    )
    low, high = (top[c].to_numpy(np.int64).view(np.uint64) for c in ("low", "high"))
    ranges, mask = top["range"].to_numpy(np.int64), ~(low ^ high)
    reached = 1 + sum(math.comb(math.ceil(math.log2(max(2, n_ranges))), k) for k in range(1, distance + 1))
    n_groups = max(MIN_GROUPS, min(reached, n_ranges))  # so a group has no more queries than index entries, about
    step = max(1, (1 << 20) // max(1, len(ranges)))

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index entries go to every group of their range, queries to one group of each range within reach."""
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                code = batch.column("code").to_numpy()[at : at + step]
                unsigned = code.view(np.uint64)
                own = range_of(unsigned)
                near = np.bitwise_count((unsigned[:, None] ^ low) & mask) <= distance
                query, node = np.nonzero(near & (own[:, None] <= ranges))  # a pair is found from its lower range
                columns = {
                    "range": np.concatenate([np.repeat(own, n_groups), ranges[node]]),
                    "part": np.concatenate([np.tile(np.arange(n_groups), len(code)), query % n_groups]),
                    "code": np.concatenate([np.repeat(code, n_groups), code[query]]),
                    "indexed": np.arange(len(code) * n_groups + len(query)) < len(code) * n_groups,
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        indexed = group["indexed"].to_numpy()
        code = group["code"].to_numpy()
        entries, queries = code[indexed], code[~indexed]
        codes, position = np.unique(np.concatenate([entries, queries]), return_inverse=True)
        entry_at, query_at = position[: len(entries)], position[len(entries) :]
        pairs = GrayIndex(entries.view(np.uint64)).search(queries.view(np.uint64), distance)
        root = linked_groups(len(codes), ((query_at[q], entry_at[e]) for q, e in pairs))
        other = root != np.arange(len(codes))
        return pd.DataFrame({"code": codes[other], "other": codes[root[other]]})

    routed = codes.mapInArrow(sent, "range long, part long, code long, indexed boolean")
    return routed.groupBy("range", "part").applyInPandas(linked, "code long, other long")


def components(links: DataFrame) -> DataFrame:
    """``code, root``: for every linked code the smallest code that it is connected with.

    Each round hangs the larger neighbours of every code below its smallest
    one, then does the same for the smaller neighbours, until every code hangs
    directly below a root. A code with very many links only takes part in
    partial minima and in joins, which Spark can split.
    """
    edges = materialize(links.select(F.greatest("code", "other").alias("high"), F.least("code", "other").alias("low")).distinct())
    while not _all_below_roots(edges):
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        edges = (
            both.filter("low > high")
            .join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
        hung = edges.join(smallest, "high")
        edges = materialize(
            hung.select("high", F.col("root").alias("low"))
            .unionAll(hung.filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low")))
            .distinct()
        )
    return edges.select(F.col("high").alias("code"), F.col("low").alias("root"))


def _all_below_roots(edges: DataFrame) -> bool:
    below = edges.groupBy("high").agg(F.count(F.lit(1)).alias("n"))
    inner = edges.select(F.col("low").alias("high")).distinct().join(below, "high", "left_semi")
    return below.filter("n > 1").select("high").unionAll(inner).isEmpty()


def label_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, code, component_id``: every document with the smallest id of its component."""
    coded = materialize(fingerprints(docs, shingle, id_col, text_col))
    by_code = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = components(near_links(by_code.select("code"), distance))
    rooted = by_code.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return coded.join(rooted.select("code", "root").join(named, "root"), "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    Only the ids that go are joined, and they are few beside the texts. Rows
    with null ids stay, since nothing tells them apart.
    """
    labels = label_near_duplicates(docs, shingle, distance, id_col, text_col)
    gone = materialize(labels.filter("doc_id != component_id").select(F.col("doc_id").alias(id_col)).distinct())
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
