"""Line-first cleaning: bad lines go, then documents that lost too much text.

A line fails as *navigation* (separators between short labels), as *symbols*
(more marks than prose has), as *unfinished* (a few words without closing
punctuation, such as menu entries and headings) or as *boilerplate* (a short
line with a stock phrase). A document is rejected when the failed lines held
more than ``MAX_LOST`` of its words, or when it fails the basic rules: under
``MIN_WORDS`` words, or over ``MAX_REPEATED`` of its words inside three-word
windows that occur at least twice.

Words are runs of characters other than ASCII white space. Each document is
judged alone, so the operator is one pass without a shuffle, and memory holds
one Arrow batch. A null or empty text has no words and is rejected. Null ids
and repeated rows pass through as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.texts import id_and_text, id_field

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5

SYMBOLS = b"#*$%&|<>"
#: Marks that prose uses rarely; a line with many for its words is not prose.
MARKS = SYMBOLS + b"!{}[]~^=\\_"
SEPARATORS = (b"|", b">", b"/", b"-", "»".encode(), "›".encode(), "•".encode(), "·".encode())
SENTENCE_ENDS = tuple(x.encode() for x in '. ! ? : ; " \' ) … ” ’ » 。 ！ ？'.split())
BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|cookie|javascript|lorem ipsum"
    rb"|click here|read more|sign (?:in|up)|log ?in\b|subscribe|newsletter|follow us|share this",
    re.IGNORECASE,
)
BOILERPLATE_WORDS = 20
FEW_WORDS = 5

STATS = "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT_SCHEMA = f"n_words long, {STATS}, base_failed boolean, kept boolean, n_lost_words long"


class Verdict(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    n_lost_words: int


def line_fault(line: bytes, words: list[bytes]) -> str | None:
    """Why a line with words fails, or None."""
    n_separators = sum(map(words.count, SEPARATORS))
    if n_separators >= 2 and 4 * n_separators >= len(words):
        return "navigation"
    n_marks = len(line) - len(line.translate(None, MARKS))
    if n_marks > 2 and 3 * n_marks > len(words):
        return "symbols"
    if len(words) < FEW_WORDS and not words[-1].endswith(SENTENCE_ENDS):
        return "unfinished"
    if len(words) < BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in ``size``-word windows that occur twice or more."""
    n = len(words)
    if n <= size:
        return 0
    first: dict[bytes, int] = {}
    codes = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    windows = codes
    for k in range(1, size):  # number the windows of k + 1 words from those of k
        _, windows = np.unique(windows[:-1] * n + codes[k:], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(n, bool)
    for k in range(size):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def judge(text: bytes) -> tuple[Verdict, list[bytes]]:
    """The verdict on a UTF-8 text, and its lines without the failed ones."""
    words: list[bytes] = []
    kept_lines, seen, n_dup, n_lost = [], set(), 0, 0
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            words += own
            n_dup += line in seen
            seen.add(line)
            if line_fault(line, own):
                n_lost += len(own)
                continue
        kept_lines.append(line)
    n = len(words)
    joined = b"".join(words)
    n_repeat = repeated_words(words)
    base_failed = n < MIN_WORDS or n_repeat > MAX_REPEATED * n
    verdict = Verdict(
        n_words=n,
        word_chars=len(joined.decode()),
        n_symbols=len(joined) - len(joined.translate(None, SYMBOLS)),
        n_dup_lines=n_dup,
        n_repeat_words=n_repeat,
        n_lost_words=n_lost,
        base_failed=base_failed,
        kept=not base_failed and n_lost <= MAX_LOST * n,
    )
    return verdict, kept_lines


def _judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        verdicts = [judge(text.as_buffer().to_pybytes())[0] for text in batch.column("text")]
        columns = [pa.array(values) for values in zip(*verdicts)]
        if columns:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *Verdict._fields])


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict per document: the fields of ``Verdict`` beside ``doc_id``."""
    return id_and_text(docs, id_col, text_col).mapInArrow(_judged, f"{id_field(docs, id_col)}, {VERDICT_SCHEMA}")


def clean_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns and without their failed lines."""

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            keep, texts = [], []
            for text in batch.column(at):
                verdict, lines = judge(text.as_buffer().to_pybytes() if text.is_valid else b"")
                keep.append(verdict.kept)
                texts.append(b"\n".join(lines) if verdict.kept else b"")
            new = pa.array(texts, pa.binary()).cast(batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(cleaned, docs.schema)
