"""Document operators against brute-force versions, on rows with every odd case."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keyflow.llm import exact_dedup, near_dedup, packing, personal_data, quality_classifier, quality_rules, sharding
from tests.llm.conftest import TEXTS

WORD = r"[^\x20\x09-\x0D]+"


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_quality_counts(odd_docs, no_docs):
    found = Counter(tuple(r) for r in quality_rules.judge_documents(odd_docs).drop("n_lost_words", "kept").collect())
    expected = Counter()
    for doc_id, text in TEXTS:
        words = re.findall(WORD, text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc_id, len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered), failed] += 1
    assert found == expected
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_cleaning_drops_menus_and_keeps_prose(spark):
    prose = "\n".join(" ".join(f"word{k}{letter}" for letter in "abcdefgh") + "." for k in range(12))
    menu = "Home | News | About | Help"
    docs = spark.createDataFrame([(1, f"{menu}\n{prose}", "x"), (2, f"{menu} | More\n" * 60 + prose, "y"), (3, None, None)], "doc_id int, text string, kept string")
    assert [tuple(r) for r in quality_rules.clean_documents(docs).collect()] == [(1, prose, "x")]


def test_exact_duplicates(odd_docs, no_docs):
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(spaced(text), []).append(doc_id)
    expected = Counter()
    for doc_id, text in TEXTS:
        ids = groups[spaced(text)]
        keep = min((i for i in ids if i is not None), default=None)
        expected[doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(spaced(text).encode()).hexdigest()] += 1
    assert Counter(tuple(r) for r in exact_dedup.label_duplicates(odd_docs).collect()) == expected
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(min(i for i in g if i) if any(g) else None for g in groups.values())
    assert exact_dedup.label_duplicates(no_docs).count() == exact_dedup.drop_duplicates(no_docs).count() == 0


def test_exact_duplicates_agree_with_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    expected = sorted(con.execute(exact_dedup.DUPLICATE_LABELS_SQL).fetchall())
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert sorted(tuple(r) for r in exact_dedup.label_duplicates(docs).collect()) == expected


def test_near_duplicate_components(odd_docs, no_docs):
    codes = []
    for doc_id, text in TEXTS:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        codes.append((doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    component = {c: c for _, c in codes}
    for _ in codes:
        for a in component:
            component[a] = min(component[b] for b in component if (a ^ b).bit_count() <= 2)
    named = {}
    for doc_id, code in codes:
        named.setdefault(component[code], []).append(doc_id)
    expected = Counter((d, c, min((i for i in named[component[c]] if i), default=None)) for d, c in codes)
    rows = near_dedup.label_near_duplicates(odd_docs).collect()
    assert Counter((r["doc_id"], r["code"] % (1 << 64), r["component_id"]) for r in rows) == expected
    assert near_dedup.label_near_duplicates(no_docs).count() == 0
    assert near_dedup.drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_links_chain_through_ranges(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "RANGE_SIZE", 50)
    random = np.random.default_rng(3)
    codes = [int(c) for c in random.integers(-(1 << 63), 1 << 63, 200)]
    for _ in range(200):  # chains of codes one or two bits apart
        codes.append(codes[-1] ^ (1 << int(random.integers(0, 63))) ^ (1 << int(random.integers(0, 63))))
    codes = sorted(set(codes))
    root = {c: c for c in codes}
    near = [(a, b) for a in codes for b in codes if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    for _ in codes:
        before = dict(root)
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    links = near_dedup.near_links(spark.createDataFrame([(c,) for c in codes], "code long"), 2)
    found = {r["code"]: r["root"] for r in near_dedup.components(links).collect()}
    assert found == {c: r for c, r in root.items() if c != r}


SEEDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def test_seed_spans(odd_docs, no_docs):
    expected = Counter()
    for doc_id, text in TEXTS:
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, p) in enumerate(SEEDS.items())
            for m in re.finditer(p, text or "")
            if valid(kind, m[0])
        ]
        expected[doc_id, ",".join(s for _, _, s in sorted(spans))] += 1
    found = personal_data.find_spans(odd_docs).select("doc_id", personal_data.span_list("seeds")).collect()
    assert Counter(map(tuple, found)) == expected
    assert personal_data.find_spans(no_docs).count() == 0


def test_contexts_reveal_unseen_identifiers(spark):
    known = [(k, f"Some text {k} and phone: +1 555 010 {1000 + k} follows.") for k in range(8)]
    docs = spark.createDataFrame([*known, (20, "Another phone: 5550109999x7 here."), (21, "Part 5550109990x7 is sold.")], "doc_id long, text string")
    learned = {r["doc_id"]: r["n"] for r in personal_data.find_spans(docs).selectExpr("doc_id", "size(learned) AS n").collect()}
    assert learned[20] == 1 and sum(learned.values()) == 1
    texts = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert texts[20] == "Another phone: [phone] here."
    assert texts[0] == "Some text 0 and phone: [phone] follows."
    assert texts[21] == "Part 5550109990x7 is sold."


def test_contexts_teach_with_as_many_unseen_values_as_seeds(spark):
    # The numbers are made up for the test.
    known = [(k, f"Entry {k} phone: +1 555 010 {1000 + k} here") for k in range(10)]
    unseen = [(100 + k, f"Entry phone: 5550{k}12345 here") for k in range(10)]
    # Numbers of two kinds follow "value", so it tells nothing.
    mixed = [(200 + k, f"value {'+1 555 020 ' if k % 2 else '10.0.0.'}{100 + k} ends") for k in range(10)]
    docs = spark.createDataFrame([*known, *unseen, *mixed, (300, "value 777012345 ends")], "doc_id long, text string")
    learned = personal_data.find_spans(docs).filter("size(learned) > 0").select("doc_id", personal_data.span_list("learned")).collect()
    assert {tuple(r) for r in learned} == {(100 + k, "phone:13:23") for k in range(10)}


def test_contexts_reveal_words_and_groups(spark):
    # All identifiers are made up for the test.
    phones = [(k, f"Entry {k} phone: +1 555 010 {1000 + k} here") for k in range(20)]
    mails = [(50 + k, f"Entry {k} mail: a{k}@example.com here") for k in range(20)]
    unseen = {
        100: ("phone: 555 010 9999 here", "phone: [phone] here"),
        101: ("phone: (555) 010-9999, here", "phone: [phone], here"),
        102: ("phone: AB12345 here", "phone: [phone] here"),
        103: ("mail: jane (at) example dot com here", "mail: [email] here"),
        104: ("mail: 'janedoe' here", "mail: '[email]' here"),
        105: ("mail: here we go, here", "mail: here we go, here"),
        106: ("see jim (at) example dot com and 555 010 7777", "see jim (at) example dot com and 555 010 7777"),
    }
    docs = spark.createDataFrame([*phones, *mails, *((k, t) for k, (t, _) in unseen.items())], "doc_id long, text string")
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert {k: redacted[k] for k in unseen} == {k: t for k, (_, t) in unseen.items()}


@pytest.mark.parametrize("size", [600, 20_000])
def test_contexts_with_few_known_values_teach_nothing(spark, size):
    """Serial numbers, and a phone number in every tenth text, all made up: the share decides, not the size."""
    text = F.when(F.col("id") % 10 == 0, F.concat(F.lit("It has number +1555"), 1_000_000 + F.col("id"))).otherwise(
        F.concat(F.lit("It has number 88"), 100_000 + F.col("id"))
    )
    found = personal_data.find_spans(spark.range(size).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert found.filter(F.size("learned") > 0).isEmpty()


def test_redaction_keeps_columns_and_rows(odd_docs):
    redacted = personal_data.redact(odd_docs)
    assert redacted.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in redacted.collect()) == Counter(i for i, _ in TEXTS)


def test_many_spans_are_redacted_as_in_a_plain_loop(spark):
    """Made-up addresses and numbers, some overlapping, in more than one block of spans."""
    rng = random.Random(5)
    forms = ["a{0}@b.example", "10.0.0.{0}", "+1 555 01{0:04}", "+1 10.2.3.{0} 5550199", "n{0}", "x"]
    texts = {i: " ".join(rng.choice(forms).format(rng.randrange(256)) for _ in range(n)) for i, n in enumerate([1, 9, 150, 900])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = {}
    for r in personal_data.find_spans(docs).collect():
        out, end = "", 0
        for span in sorted([*r["seeds"], *r["learned"]]):
            if span["start"] >= end:
                out += texts[r["doc_id"]][end : span["start"]] + f"[{personal_data.KINDS[span['kind_no']]}]"
            end = max(end, span["end"])
        expected[r["doc_id"]] = out + texts[r["doc_id"]][end:]
    assert {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()} == expected


def test_packed_pieces_stay_in_their_partition(spark):
    """Only counts move between tasks. Lengths repeat within and across partitions and batches."""
    pieces = spark.range(0, 30000, 1, 3).selectExpr("id", "id % 7 + 1 AS length", "spark_partition_id() AS stored_in")
    packed = packing.pack(pieces, 16).selectExpr("*", "spark_partition_id() AS found_in").collect()
    assert len(packed) == 30000 and all(r["stored_in"] == r["found_in"] for r in packed)
    taken = {(r["sequence_id"], r["offset"] + k) for r in packed for k in range(r["length"])}
    assert len(taken) == sum(r["length"] for r in packed) and max(at for _, at in taken) < 16


@pytest.mark.parametrize("top", [2048, 700, 90])
def test_packing_plans_are_tight(top):
    random = np.random.default_rng(top)
    counts = {int(k): int(n) for k, n in zip(random.integers(1, top + 1, 400), random.integers(1, 500, 400))}
    places = packing.plan_places(counts, 2048)
    assert places[:, 3].max() + 1 <= 1.03 * sum(k * n for k, n in counts.items()) / 2048 + 1


def test_shards(odd_docs, no_docs):
    records = sharding.slotted_records(odd_docs)
    sizes = sharding.slot_sizes(records)
    shard_of = sharding.edit_map([None] * len(sizes), [b for b, _ in sizes], 3)
    rows = sharding.place_records(records, shard_of, sizes).collect()
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in TEXTS)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected
    for shard in {r["shard"] for r in rows}:
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))
    none = sharding.slotted_records(no_docs)
    assert sharding.place_records(none, shard_of, sharding.slot_sizes(none)).count() == 0


def test_editing_a_map_moves_few_slots(spark, tmp_path):
    sizes = np.random.default_rng(1).integers(1, 1000, 4096).tolist()
    old = sharding.edit_map([None] * 4096, sizes, 40)
    new = sharding.edit_map(old, sizes, 41)
    loads = np.bincount(new, sizes, 41)
    assert loads.max() < 1.01 * loads.mean() and loads.min() > 0.99 * loads.mean()
    assert sum(a != b for a, b in zip(old, new)) < 4096 / 10
    for version, shard_of in enumerate((old, new)):
        sharding.save_map(spark, shard_of, str(tmp_path / "map"), version)
    assert sharding.load_map(spark, str(tmp_path / "map"), 0) == old


def test_features_and_scores_equal_a_plain_loop(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (9, 0), (10, 0)], "doc_id long, label int")
    model = quality_classifier.train(odd_docs.selectExpr("doc_id", "coalesce(text, '') AS text"), labels)
    assert np.any(model.margins)

    def bucket(value, salt):
        return ((value ^ salt) * 2654435769 % 2**32) >> (32 - quality_classifier.BUCKET_BITS)

    def score(text):
        buckets = []
        words = [sum((b + 1) * int(quality_classifier.PLACES[k % 64]) for k, b in enumerate(w)) % 2**32 for w in text.split()]
        buckets += [bucket(w, 1) for w in words] + [bucket((b - a) % 2**32, 2) for a, b in zip(words, words[1:])]
        data = text + b"\n"
        for n in quality_classifier.NGRAMS:
            for k in range(len(data) - n + 1):
                gram = data[k : k + n]
                if len(gram[1:-1].split()) == 1 and len(gram[1:-1].split()[0]) == n - 2:
                    value = 0
                    for b in gram:
                        value = (value * 16777619 + b + 1) % 2**32
                    buckets.append(bucket(value, n))
        odds = np.mean(model.margins[buckets], dtype=float) + model.bias if buckets else model.prior
        return 1 / (1 + np.exp(-odds))

    short = [(i, t) for i, t in TEXTS if len(t or "") < 5000]
    docs = spark.createDataFrame(short, "doc_id long, text string").coalesce(1)
    scores = [r["score"] for r in quality_classifier.score(docs, model).collect()]
    assert scores == pytest.approx([score((t or "").encode()) for _, t in short], abs=1e-5)


def test_classifier_tells_noise_from_prose(spark, odd_docs, no_docs):
    random = np.random.default_rng(2)
    words = ["river", "stone", "walks", "under", "bright", "morning", "carries", "letters"]
    texts = [" ".join(random.choice(words, 60)) if k % 2 else " ".join(f"{w}$$%" for w in random.choice(words, 60)) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    model = quality_classifier.train(docs, labels.filter("doc_id < 120"))
    scores = quality_classifier.score(docs, model).filter("doc_id >= 120").collect()
    assert all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in scores)
    odd = quality_classifier.score(odd_docs, model).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality_classifier.score(no_docs, model).count() == 0
    assert quality_classifier.train(docs, labels.limit(0)).bias == 0
