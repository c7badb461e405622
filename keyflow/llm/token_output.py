"""Token ids in files with as few bits for each id as the vocabulary needs.

A file holds whole documents. It begins with a table of offsets, one for each
document's block of ids, so a document is found without reading those before
it. As all ids have the same width, any stretch of them is unpacked in a few
vectorised steps (see ``TokenFile``). Files follow one another in the order of
the document ids.

Words repeat, so a task encodes each distinct word once and copies its ids to all
its places. This needs a tokenizer that lower-cases, and whose tokens span
neither white space nor the end of a run of letters.

Spark's own writer puts the files in place, so a lost executor or a repeated
task leaves neither gaps nor copies. No task holds more than one file: at most
``FILE_TOKENS`` ids, or a single longer document.

Defined cases: a null or empty text is the end id alone. Null ids come first.
Repeated rows are written like others. An empty table gives no documents.
"""

from __future__ import annotations

import json
import os
import struct
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from tokenizers import Tokenizer

from keyflow.llm.texts import id_and_text
from keyflow.operators.scan import running_aggregates
from keyflow.session import materialize

FILE_TOKENS = 1 << 22
#: Bytes of text encoded at once; only whole texts are added to a slice.
SLICE_BYTES = 1 << 23
#: A letter and the ASCII mark after it.
LETTER_END = r"([a-z])([!-&(-/:-@\[-`{-~])"
#: A task forgets the words it has encoded when there are more.
KNOWN_WORDS = 1 << 19
#: First bytes of a file, bits of an id, the file's place in the order, documents, bytes of their names.
HEADER = "<4sIQQQ"
MAGIC = b"IDS1"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, the lowest first. Eight ids take ``bits`` bytes, and the last eight are filled up."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.ravel()[: len(ids)] = ids
    packed = np.zeros((len(eights), bits), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        shifted = eights[:, place] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            packed[:, byte + k] |= (shifted >> np.uint64(8 * k)).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(data: bytes | memoryview, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from place ``start`` up to ``end``, read without those around them."""
    first = start // 8
    packed = np.frombuffer(data, np.uint8, (-(-end // 8) - first) * bits, first * bits).reshape(-1, bits)
    eights = np.empty((len(packed), 8), np.uint32)
    for place in range(8):
        byte, shift = divmod(place * bits, 8)
        value = np.zeros(len(packed), np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= packed[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        eights[:, place] = value >> np.uint64(shift) & np.uint64((1 << bits) - 1)
    return eights.ravel()[start - 8 * first : end - 8 * first]


def file_content(order: int, names: list, ids: list[np.ndarray], bits: int) -> bytes:
    """One file: header, offsets, document ids as JSON, token ids."""
    listed = json.dumps(names, default=str).encode()
    offsets = np.cumsum([0, *map(len, ids)], dtype="<u8")
    return b"".join([struct.pack(HEADER, MAGIC, bits, order, len(names), len(listed)), offsets.tobytes(), listed, pack_ids(np.concatenate(ids), bits)])


class TokenFile:
    """A file's content, or a memory map of it, with random access to its documents."""

    def __init__(self, data: bytes | memoryview) -> None:
        magic, self.bits, self.order, n_documents, n_listed = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.offsets = np.frombuffer(data, "<u8", n_documents + 1, struct.calcsize(HEADER)).astype(np.int64)
        names_at = struct.calcsize(HEADER) + 8 * (n_documents + 1)
        self.names = json.loads(bytes(data[names_at : names_at + n_listed]))
        self.packed = memoryview(data)[names_at + n_listed :]

    def __len__(self) -> int:
        return len(self.names)

    def __getitem__(self, document: int) -> np.ndarray:
        return self.stretch(self.offsets[document], self.offsets[document + 1])

    def stretch(self, start: int, end: int) -> np.ndarray:
        """Ids by their place in the file, over any number of documents."""
        return unpack_ids(self.packed, self.bits, int(start), int(end))


class WordEncoder:
    """Encodes texts word by word, and keeps the ids of the words it has met."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already take all cores
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.encode_special_tokens = True  # in a text their names are ordinary text
        # Runs of lower-case letters are ready for merging, so they skip the steps before it.
        self.merges = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None, "pre_tokenizer": None}))
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        plain = [word for word in new if word.isascii() and word.isalpha()]
        others = [word for word in new if not (word.isascii() and word.isalpha())]
        for tokenizer, part in ((self.merges, plain), (self.whole, others)):
            found = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update(zip(part, (array("I", e.ids).tobytes() for e in found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many belong to each text."""
        lower = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, LETTER_END, r"\1 \2"))
        listed = words.flatten().dictionary_encode()
        distinct = listed.dictionary.to_pylist()
        self.learn(distinct)
        ids = [self.known[word] for word in distinct]
        pool = np.frombuffer(b"".join(ids), np.uint32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = listed.indices.to_numpy(zero_copy_only=False)
        repeated = sizes[which]
        ends = np.cumsum(repeated)
        from_pool = np.repeat((np.cumsum(sizes) - sizes)[which] - ends + repeated, repeated)
        ends_of_texts = np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pool[from_pool + np.arange(len(from_pool))], np.diff(ends_of_texts)


def id_bytes(bits: int) -> int:
    """The bytes that hold an id on its way to a file."""
    return 2 if bits <= 16 else 4


def range_starts(docs: DataFrame, n: int) -> list[tuple[bool, object]]:
    """The least document ids of ``n`` ranges of about equal size; an id of very many rows starts several."""
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"))
    key = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    starts = rows.repartitionByRange(n, "doc_id", "row").groupBy(F.spark_partition_id()).agg(F.min(key).alias("start"))
    return sorted((tuple(r["start"]) for r in starts.collect()), key=lambda start: (start[0], start[1] if start[0] else 0))


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int, width: int, starts: list[tuple[bool, object]]) -> DataFrame:
    """``doc_id, range, ids``: the token ids of every text and the end id, as little-endian numbers of ``width`` bytes.

    ``range`` is the document's place in ``starts``.
    """
    known_starts = [start if start[0] else (False, 0) for start in starts]

    def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_split = WordEncoder(tokenizer_json), 0
        for batch in batches:
            for part in slices(batch):
                ids, sizes = encoder.encode(part.column("text"))
                ends = np.cumsum(sizes)
                closed = np.insert(ids, ends, end_id).astype(f"<u{width}")
                offsets = np.concatenate([[0], width * (ends + np.arange(1, len(ends) + 1))]).astype(np.int32)
                column = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(closed)])
                ranges = []
                for doc_id in part.column("doc_id").to_pylist():
                    key = (doc_id is not None, doc_id if doc_id is not None else 0)
                    first, end = bisect_left(known_starts, key), bisect_right(known_starts, key)
                    n_split += 1
                    ranges.append(first + n_split % (end - first) if end > first else max(end - 1, 0))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ranges, pa.int32()), column], ["doc_id", "range", "ids"])

    return docs.mapInArrow(encoded, StructType().add(docs.schema["doc_id"]).add("range", "integer").add("ids", "binary"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the token ids of all documents to ``folder``, in ascending order of the document ids."""
    bits = (Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1).bit_length()
    width = id_bytes(bits)
    texts = id_and_text(docs, id_col, text_col)
    # The ranges come from the ids alone, so that each text is read and encoded once and its ids are sent once.
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = encode_documents(texts, tokenizer_json, end_id, width, range_starts(texts, n_ranges))

    def files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = TaskContext.get().partitionId() << 32
        names, ids, n_tokens = [], [], 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"content": pa.array([file_content(order, names, ids, bits)], pa.binary())})

        for batch in batches:
            for name, document in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                found = np.frombuffer(document.as_buffer(), f"<u{width}")
                if ids and n_tokens + len(found) > FILE_TOKENS:
                    yield closed()
                    order += 1
                    names, ids, n_tokens = [], [], 0
                names.append(name)
                ids.append(found)
                n_tokens += len(found)
        if ids:
            yield closed()

    content = encoded.repartitionById(n_ranges, "range").sortWithinPartitions("doc_id").select("doc_id", "ids").mapInArrow(files, "content binary")
    # As text the bytes stay as they are, and each row becomes a file; a line feed follows the last id.
    content.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str, id_type: str | DataType = "long") -> DataFrame:
    """``doc_id, file, place, ids``: every document of the files, by its place in them.

    ``ids`` are little-endian 32-bit numbers.
    """

    def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                ids = file.stretch(0, file.offsets[-1]).astype("<u4")
                columns = {
                    "doc_id": pa.array([None if n is None else str(n) for n in file.names], pa.string()),
                    "file": pa.array(np.full(len(file), file.order, np.int64)),
                    "place": pa.array(np.arange(len(file))),
                    "ids": pa.BinaryArray.from_buffers(
                        pa.binary(), len(file), [None, pa.py_buffer((4 * file.offsets).astype(np.int32)), pa.py_buffer(ids)]
                    ),
                }
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(opened, "doc_id string, file long, place long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def document_starts(documents: DataFrame) -> DataFrame:
    """``documents`` with ``start``, the number of ids in all documents before each.

    Needs ``file, place, n_tokens``; each file is summed by itself, then the files in a row.
    """
    order = {"keys": [], "order": [F.col("place")], "chunk": F.col("file"), "inclusive": False}
    return running_aggregates(materialize(documents), aggs={"start": ("sum", F.col("n_tokens"))}, **order).fillna(0, ["start"])
