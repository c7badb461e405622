"""Byte-level BPE without regular expressions, on many texts at a time.

1. *Classes.* Each code point gets a class from a table: letter, number, space,
   other white space, apostrophe or other. A look at the next characters
   refines it: white space before more white space, an apostrophe that begins
   a contraction.
2. *Boundaries.* A small automaton says where a slice begins. Each class is a
   function from state to state; such functions compose associatively, so the
   states of all positions come from a blocked prefix scan over the table of
   compositions, not from a loop over characters.
3. *Merging.* Slices repeat, so their ids are cached. New slices of one length
   form a matrix in which every row merges its lowest-ranked pair per step.
4. *Decoding.* Ids come with the byte offset of each token in the text, which
   says where the token's bytes go.

The slices are those of ``SPLIT_PATTERN``, which other encoders for the same
vocabulary take; the tests compare with one.

Defined cases: a null or empty text has no ids; null ids and repeated rows pass
through.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from keyflow.llm.texts import id_and_text, id_field

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Character classes, then the classes that depend on what follows.
LETTER, NUMBER, OTHER, APOSTROPHE, SPACE, WHITE, END = range(7)
SHORT_CONTRACTION, LONG_CONTRACTION, INNER_WHITE = range(7, 10)
N_CLASSES = 10
END_POINT = 0x110000

#: States: what the slice that holds the last character can still take.
FRESH, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, WHITES, ONE_MORE, TWO_MORE = range(8)
N_STATES = 8

#: Code points worked on at once, which bounds the memory beside the texts.
BLOCK_CHARS = 1 << 20
SCAN_ROWS = 4096
#: Documents in one batch of results.
ROWS_OUT = 1000
#: Longer slices merge with a heap, which takes n log n steps instead of n * n.
LONG_SLICE = 256
MAX_CACHED = 600_000
NO_MERGE = np.iinfo(np.int32).max


def _next_state(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether the character begins a slice."""
    if kind == LETTER:
        if state in (TWO_MORE, ONE_MORE):
            return (ONE_MORE if state == TWO_MORE else FRESH), False
        return LETTERS, state not in (LETTERS, AFTER_SPACE)
    if kind == NUMBER:
        return NUMBERS, state not in (NUMBERS, AFTER_SPACE)
    if kind in (OTHER, APOSTROPHE, SHORT_CONTRACTION, LONG_CONTRACTION):
        if kind in (OTHER, APOSTROPHE) or state in (OTHERS, AFTER_SPACE):
            return OTHERS, state not in (OTHERS, AFTER_SPACE)
        return (ONE_MORE if kind == SHORT_CONTRACTION else TWO_MORE), True
    if kind == INNER_WHITE:
        return WHITES, state != WHITES
    return (AFTER_SPACE if kind == SPACE else FRESH), True


class Automaton(NamedTuple):
    """Transition functions by number; the first ``N_CLASSES`` are those of the classes."""

    apply: np.ndarray  # [function, state] -> state
    compose: np.ndarray  # [first, second] -> function
    begins: np.ndarray  # [class, state] -> whether a slice begins


def build_automaton() -> Automaton:
    steps = [[_next_state(state, kind) for state in range(N_STATES)] for kind in range(N_CLASSES)]
    functions = [tuple(state for state, _ in row) for row in steps]
    number = {f: k for k, f in reversed(list(enumerate(functions)))}
    rows = []
    for first in functions:  # grows while it is read, until closed under composition
        row = []
        for second in functions[:N_CLASSES]:
            both = tuple(second[state] for state in first)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
            row.append(number[both])
        rows.append(row)
    compose = [[number[tuple(g[state] for state in f)] for g in functions] for f in functions]
    begins = [[begin for _, begin in row] for row in steps]
    return Automaton(np.array(functions, np.uint8), np.array(compose, np.uint8), np.array(begins))


def class_table() -> np.ndarray:
    """The class of every code point, and of the end mark behind each text.

    The Unicode data is that of the installed tiktoken, so that new characters
    fall into the same classes there and here.
    """
    every = "".join(chr(c) for c in range(END_POINT) if not 0xD800 <= c < 0xE000)
    bytes_only = {bytes([b]): b for b in range(256)}
    table = np.full(END_POINT + 1, OTHER, np.uint8)
    for kind, members in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        found = tiktoken.Encoding("members", pat_str=members, mergeable_ranks=bytes_only, special_tokens={})
        table[[ord(c) for c in found.decode(found.encode_ordinary(every))]] = kind
    table[[ord(" "), ord("'"), END_POINT]] = SPACE, APOSTROPHE, END
    return table


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """A ready-made encoder that gives the same ids, for jobs that need nothing else."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoded(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray  # where each token begins in the UTF-8 text, and the text's length


class ByteBpe:
    """Encoder and decoder for a vocabulary given as ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = sorted(ranks, key=ranks.get)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("ranks must count from 0 without gaps")
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        pairs = {
            ranks[t[:k]] << 32 | ranks[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.whole = {t: np.uint32(r).tobytes() for t, r in ranks.items()}
        self.classes = class_table()
        self.automaton = build_automaton()
        self.cache = dict(self.whole)

    def encode(self, texts: Sequence[bytes]) -> Iterator[Encoded]:
        """Ids and offsets of each UTF-8 text, in order."""
        start, size = 0, 0
        for k, text in enumerate(texts):
            size += len(text) + 1
            if size >= BLOCK_CHARS or k + 1 == len(texts):
                yield from self._encode_block(texts[start : k + 1])
                start, size = k + 1, 0

    def decode(self, encoded: Encoded) -> bytes:
        ids, offsets = encoded
        source = np.repeat(self.starts[ids] - offsets[:-1], np.diff(offsets))
        return self.bytes[source + np.arange(offsets[-1])].tobytes()

    def _encode_block(self, texts: Sequence[bytes]) -> Iterator[Encoded]:
        slices, ends = self._slices(texts)
        if len(self.cache) > MAX_CACHED:
            self.cache = dict(self.whole)
        self._merge_new(set(slices).difference(self.cache))
        ids_of = self.cache.__getitem__
        begin = 0
        for end in ends.tolist():
            ids = np.frombuffer(b"".join(map(ids_of, slices[begin:end])), np.uint32)
            yield Encoded(ids, np.append(0, np.cumsum(self.lengths[ids])))
            begin = end

    def _slices(self, texts: Sequence[bytes]) -> tuple[list[bytes], np.ndarray]:
        """The slices of all texts, and how many there are up to the end of each text.

        Every text ends with an empty slice, that of its end mark.
        """
        mark = np.array([END_POINT], np.uint32)
        points = np.concatenate([x for t in texts for x in (np.frombuffer(t.decode().encode("utf-32-le"), np.uint32), mark)])
        kinds = self._refined_classes(points)
        begins = np.flatnonzero(self._slice_begins(kinds))
        width = (points < END_POINT).astype(np.int8) + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        width[points == END_POINT] = 0
        at = (np.cumsum(width, dtype=np.int64) - width)[begins].tolist()
        joined = b"".join(texts)
        at.append(len(joined))
        return [joined[a:b] for a, b in zip(at, at[1:])], np.flatnonzero(kinds[begins] == END) + 1

    def _refined_classes(self, points: np.ndarray) -> np.ndarray:
        kinds = self.classes[points]
        white = (kinds == SPACE) | (kinds == WHITE)
        before_more = np.flatnonzero(white[:-1] & (white[1:] | (kinds[1:] == END)))
        apostrophes = np.flatnonzero(kinds == APOSTROPHE)
        for k in apostrophes.tolist():
            follow = "".join(map(chr, points[k + 1 : k + 3][points[k + 1 : k + 3] < END_POINT].tolist()))
            if follow[:1] in ("s", "t", "m", "d"):
                kinds[k] = SHORT_CONTRACTION
            elif follow in ("re", "ve", "ll"):
                kinds[k] = LONG_CONTRACTION
        kinds[before_more] = INNER_WHITE
        return kinds

    def _slice_begins(self, kinds: np.ndarray) -> np.ndarray:
        """Whether a slice begins at each position, by a prefix scan in blocks.

        The positions form ``SCAN_ROWS`` rows. One pass composes each row into a
        single function, a doubling scan over the rows gives the state that each
        one starts in, and a second pass runs all rows from there.
        """
        apply, compose, begins = self.automaton
        n = len(kinds)
        columns = -(-n // SCAN_ROWS)
        steps = np.full(columns * SCAN_ROWS, END, np.uint8)
        steps[:n] = kinds
        steps = np.ascontiguousarray(steps.reshape(SCAN_ROWS, columns).T)
        row = steps[0]
        for step in steps[1:]:
            row = compose[row, step]
        shift = 1
        while shift < SCAN_ROWS:
            row = np.concatenate([row[:shift], compose[row[:-shift], row[shift:]]])
            shift *= 2
        state = np.append(np.uint8(FRESH), apply[row[:-1], FRESH])
        found = np.empty(steps.shape, bool)
        for k, step in enumerate(steps):
            found[k] = begins[step, state]
            state = apply[step, state]
        return found.T.reshape(-1)[:n]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or ``NO_MERGE``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def _merge_new(self, slices: set[bytes]) -> None:
        by_length: dict[int, list[bytes]] = {}
        for piece in slices:
            by_length.setdefault(len(piece), []).append(piece)
        for length, pieces in by_length.items():
            if length == 0:
                self.cache[b""] = b""
            elif length > LONG_SLICE:
                self.cache.update((p, self._merge_long(p)) for p in pieces)
            else:
                self._merge_equally_long(pieces, length)

    def _merge_equally_long(self, pieces: list[bytes], length: int) -> None:
        """Each step merges one pair in every row that has one, so the rows left stay equally long."""
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)].reshape(-1, length)
        which = np.arange(len(pieces))
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(which):
            width = ids.shape[1]
            if width > 1:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(at)), at]
                more = best < NO_MERGE
            else:
                more = np.zeros(len(which), bool)
            done = ids[~more].astype(np.uint32).tobytes()
            for k, piece in enumerate(which[~more].tolist()):
                self.cache[pieces[piece]] = done[4 * width * k : 4 * width * (k + 1)]
            which = which[more]
            if not len(which):
                break
            ids, ranks, at, best = ids[more], ranks[more], at[more], best[more]
            rows, column = np.arange(len(at)), np.arange(width - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), axis=1)
            ids[rows, at] = best
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] >= at[:, None]), axis=1)
            left, right = at > 0, at < width - 2
            ranks[rows[left], at[left] - 1] = self._rank(ids[rows[left], at[left] - 1], best[left])
            ranks[rows[right], at[right]] = self._rank(best[right], ids[rows[right], at[right] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self._rank(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(rank, k) for k, rank in enumerate(ranks) if rank < NO_MERGE]
        heapq.heapify(queue)
        ranks.append(NO_MERGE)
        while queue:
            rank, k = heapq.heappop(queue)
            if ranks[k] != rank:
                continue
            gone = after[k]
            ids[k], ids[gone], ranks[gone] = rank, None, NO_MERGE
            after[k] = after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self._pair_rank(ids[left], ids[right]) if right < len(ids) else NO_MERGE
                    if ranks[left] < NO_MERGE:
                        heapq.heappush(queue, (ranks[left], left))
        return np.array([i for i in ids if i is not None], np.uint32).tobytes()

    def _pair_rank(self, left: int, right: int) -> int:
        pair = left << 32 | right
        at = min(int(np.searchsorted(self.pairs, pair)), len(self.pairs) - 1)
        return int(self.merged[at]) if self.pairs[at] == pair else NO_MERGE


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the ids as little-endian 32-bit integers, and the text decoded from them."""
    bpe = ByteBpe(ranks)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                results = list(bpe.encode(part.column("text").cast(pa.binary()).to_pylist()))
                ids = pa.array([x.ids.astype("<u4").tobytes() for x in results], pa.binary())
                decoded = pa.array([bpe.decode(x) for x in results], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encoded, f"{id_field(docs, id_col)}, ids binary, decoded binary")
