"""Token files: packing, random access, and the ids of the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm import token_output
from tests.llm.conftest import TEXTS

END = 1


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=70), st.data())
def test_any_stretch_of_packed_ids_comes_back(bits, values, data):
    ids = np.array([v % (1 << bits) for v in values], np.uint32)
    packed = token_output.pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert token_output.unpack_ids(packed, bits, start, end).tolist() == ids[start:end].tolist()


def expected_ids(text, model):
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


@pytest.mark.parametrize("file_tokens, slice_bytes", [(1 << 22, 1 << 23), (500, 100)])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch, model, file_tokens, slice_bytes):
    monkeypatch.setattr(token_output, "FILE_TOKENS", file_tokens)
    monkeypatch.setattr(token_output, "SLICE_BYTES", slice_bytes)
    texts = [*TEXTS, (13, "<|endoftext|> ́a é ΑΣ x\x1fy\xa0İ DON'T 's 12"), (14, "é\ń"), (-5, "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    folder = str(tmp_path / "tokens")
    token_output.write_token_files(docs, folder, model, END)
    read = token_output.read_token_files(spark, folder)
    rows = sorted(read.collect(), key=lambda r: (r["file"], r["place"]))
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    found = sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert found == sorted((str(i), expected_ids(t, model)) for i, t in texts)
    placed = token_output.document_starts(read.selectExpr("file", "place", "octet_length(ids) div 4 AS n_tokens", "crc32(ids) AS crc"))
    start = 0
    for row, doc in zip(sorted(placed.collect(), key=lambda r: (r["file"], r["place"])), rows):
        assert (row["start"], row["n_tokens"], row["crc"]) == (start, len(doc["ids"]) // 4, zlib.crc32(doc["ids"]))
        start += row["n_tokens"]
    files = [name for name in os.listdir(folder) if name.startswith("part")]
    first = token_output.TokenFile((tmp_path / "tokens" / min(files)).read_bytes())
    assert [first[k].tolist() for k in range(len(first))] == [np.frombuffer(r["ids"], "<u4").tolist() for r in rows[: len(first)]]


def test_a_frequent_id_spreads_over_ranges(spark):
    ids = spark.createDataFrame([(7 if k % 3 else k,) for k in range(3000)], "doc_id long")
    starts = token_output.range_starts(ids, 8)
    assert starts == sorted(starts) and len(starts) > 6 and starts.count((True, 7)) > 3


def test_no_documents_and_text_ids(spark, tmp_path, model):
    named = spark.createDataFrame([("b", "two words"), ("a", None)], "name string, body string")
    token_output.write_token_files(named, str(tmp_path / "named"), model, END, "name", "body")
    rows = token_output.read_token_files(spark, str(tmp_path / "named"), "string").orderBy("file", "place").collect()
    assert [r["doc_id"] for r in rows] == ["a", "b"]
    token_output.write_token_files(named.limit(0), str(tmp_path / "none"), model, END, "name", "body")
    assert token_output.read_token_files(spark, str(tmp_path / "none")).count() == 0
