"""Personal data by patterns, and by contexts learned from what the patterns find.

1. Seed patterns find e-mail addresses, IP addresses, card and phone numbers.
2. The words before a seed are a lexical pattern. Words with digits, groups of
   numbers and spelled-out addresses that follow the same words are candidates.
3. Patterns and values form a graph. Known values of one kind speak for a
   pattern and known values of other kinds against it; unknown ones only
   dilute the evidence. A fixed share of a pattern's values must be known,
   and more where the values are few. A value
   is as likely as the share of its places that follow reliable patterns. A
   few rounds of scoring let found values support further patterns.
4. Candidates that score high enough are reported beside the seeds.
5. Where some patterns proved reliable, a second scan looks for plain words
   after them. These count against their pattern, and are reported where it
   stays reliable and the word seldom stands elsewhere.

Only built-in functions run, and what goes on from a scan is spans and their
contexts. Scores are grouped sums, so a common context or value is summed
before it is sent. The scans are linear in the length of a text.

Defined cases: a null or empty text has no spans. Null ids and repeated rows
come back as they are. Spans of different kinds may overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.texts import id_and_text
from keyflow.session import materialize

#: Kinds in the order in which spans with the same start are listed. Possessive
#: repeats and the look behind keep long runs of one class linear; they match
#: what the plain forms match.
SEEDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(SEEDS)
AT = r"\x20?(?:[(\[{<](?:at|AT|@)[)\]}>]|(?<=\x20)(?:at|AT|@)(?=\x20))\x20?"
DOT = r"(?:\.|\x20?[(\[{<](?:dot|DOT|\.)[)\]}>]\x20?|\x20(?:dot|DOT)\x20)"
#: An address as in "name (at) host dot org".
SPELLED = rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{DOT}[A-Za-z0-9_%+-]++)*+{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++"
#: A word from its first digit on, or from a bracket around its first digits, with the groups of digits after it.
NUMBER = r"(?:\((?=[0-9]++\)))?+[0-9][^\s]*+(?:(?<=[0-9)])\x20\(?+[0-9][0-9().-]*+(?![^\s,;:!?'\"\]])){0,8}+"
CANDIDATE = f"{SPELLED}|{NUMBER}"
#: What may enclose a value or follow it.
OPENING, CLOSING = "([{<\"'", ".,;:!?)]}>\"'"
WHITE = " \t\n\v\f\r"
#: How far before a span its context is looked for.
CONTEXT = 60
ROUNDS = 3
#: Known values that a context needs, and the share of them that must be of one kind.
MIN_VALUES = 3
MIN_PURITY = 0.8
#: Least share of a context's values that are known, however many there are.
MIN_SHARE = 0.4
#: Least share of known values times the logarithm of their number, so that a few values must agree better.
MIN_EVIDENCE = 1.0
#: Least share of a value's places that follow reliable contexts.
MIN_SCORE = 0.5
#: About 10 MB of contexts.
FEW_CONTEXTS = 100_000
BLOCK = 64


def in_blocks(values: Column, size: Column) -> Column:
    """The places of blocks of ``size`` entries in an array that isn't empty."""
    return F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int"))


def earlier_total(lengths: Column, merge: Callable[[Column, Column], Column] = lambda a, x: a + x) -> Column:
    """For every entry of an array the sum of the entries before it, with block sums to keep long arrays cheap.

    Another ``merge`` than the sum works if 0 changes no value.
    """

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), merge)

    blocks = F.transform(
        in_blocks(lengths, F.lit(BLOCK)),
        lambda b: total(F.slice(lengths, b * BLOCK + 1, F.lit(BLOCK))),
    )
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(merge(F.element_at(a, -1), x))))

    def in_block(start: Column, b: Column) -> Column:
        first = b * BLOCK + 1
        return F.transform(F.slice(lengths, first, F.lit(BLOCK)), lambda _, i: merge(start, total(F.slice(lengths, first, i))))

    return F.flatten(F.transform(before, in_block))


def with_matches(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds ``name``: the matches in ``text`` as ``(start, end, value, before)``, in code points."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    if name == "email":
        found = F.when(F.contains("text", F.lit("@")), found).otherwise(F.array().cast("array<string>"))
    some = F.size("_found") > 0
    df = df.withColumn("_found", found).withColumn("_between", F.when(some, F.split("text", pattern, -1)))
    steps = F.transform("_found", lambda x, i: F.length(x) + F.length(F.get("_between", i)))
    df = df.withColumn("_steps", F.when(some, steps)).withColumn("_earlier", F.when(some, earlier_total(F.col("_steps"))))

    def span(value: Column, i: Column) -> Column:
        start = F.get("_earlier", i) + F.length(F.get("_between", i))
        before = F.substring(F.get("_between", i), -CONTEXT, CONTEXT)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"))

    return df.withColumn(name, F.transform("_found", span)).drop("_found", "_between", "_steps", "_earlier")


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: F.coalesce(x.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        digits = F.reverse(F.translate(value, " -", ""))

        def luhn(total: Column, i: Column) -> Column:
            digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return total + digit - F.when(digit > 9, 9).otherwise(0)

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), luhn)
        return F.length(digits).between(12, 19) & (total % 10 == 0)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def seed_spans(docs: DataFrame) -> DataFrame:
    """Adds ``seeds`` and ``candidates`` to rows with a ``text``: arrays of ``(start, kind_no, end, value, before)``."""
    for kind, pattern in SEEDS.items():
        docs = with_matches(docs, kind, pattern)

    def listed(kind: str) -> Column:
        valid = F.filter(kind, lambda m: is_valid(kind, m["value"]))
        number = F.lit(KINDS.index(kind)).alias("kind_no")
        return F.transform(valid, lambda m: F.struct(m["start"], number, m["end"], m["value"], m["before"]))

    docs = docs.withColumn("seeds", F.array_sort(F.concat(*[listed(k) for k in KINDS]))).drop(*KINDS)
    docs = with_matches(docs, "candidates", CANDIDATE)

    def whole_word(m: Column) -> Column:
        head = F.regexp_extract(m["before"], r"[^\s=:\"'(\[]*$", 0)
        value = F.rtrim(F.concat(head, m["value"]), F.lit(CLOSING))
        start = m["start"] - F.length(head)
        before = F.substring(m["before"], F.lit(1), F.length(m["before"]) - F.length(head))
        return F.struct(
            start.alias("start"), F.lit(None).cast("int").alias("kind_no"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before")
        )

    def meet(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (a["end"] > b["start"])

    # As many blocks of seeds as seeds in a block, so that a text with very many of both stays cheap.
    size = F.greatest(F.lit(8), F.ceil(F.sqrt(F.size("seeds"))).cast("int"))

    def block(b: Column) -> Column:
        part = F.slice("seeds", b * size + 1, size)
        end = F.array_max(F.transform(part, lambda s: s["end"]))
        return F.struct(F.get(part, F.lit(0))["start"].alias("start"), end.alias("end"), part.alias("seeds"))

    docs = docs.withColumn("candidates", F.transform("candidates", whole_word))
    docs = docs.withColumn("blocks", F.when(F.size("seeds") > 0, F.transform(in_blocks(F.col("seeds"), size), block)))
    apart = F.filter(
        "candidates", lambda c: ~F.exists("blocks", lambda b: meet(b, c) & F.exists(b["seeds"], lambda s: meet(s, c)))
    )
    return docs.withColumn("candidates", F.when(F.col("blocks").isNull(), F.col("candidates")).otherwise(apart)).drop("blocks")


def contexts(before: Column) -> Column:
    """The lexical patterns of a span: the word before it, and the two words before it."""
    words = F.filter(F.split(F.lower(before), r"\s+"), lambda w: w != "")
    one = F.element_at(words, -1)
    two = F.concat_ws(" ", F.element_at(words, -2), one)
    return F.when(F.size(words) > 1, F.array(one, two)).when(F.size(words) == 1, F.array(one))


def is_telling(known: Column, values: Column) -> Column:
    """Whether ``known`` values of one kind among all ``values`` of a context speak for that kind."""
    share = known / values
    return (share >= MIN_SHARE) & (share * F.log2(known + 1) >= MIN_EVIDENCE)


def learn_values(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates that reliable contexts mark as a kind of personal data, and these contexts.

    ``spans`` has ``value, kind_no, before``; candidates have no kind. Returns
    ``value, kind_no`` and ``context, kind_no, sum, n``: how much the known
    values of a context weigh, and how many values it has.
    """
    links = materialize(
        spans.select("value", "kind_no", F.explode(contexts(F.col("before"))).alias("context"))
        .groupBy("context", "value")
        .agg(F.min("kind_no").alias("seed_kind"), F.count(F.lit(1)).alias("places"))
    )
    unknown = links.filter("seed_kind IS NULL").select("context", "value", "places")
    # Every place has a context of one word, and most have one of two words as well.
    pair = F.contains("context", F.lit(" "))
    all_places = unknown.filter(~pair).groupBy("value").agg(F.sum("places").alias("all_places"))
    found = None
    for _ in range(ROUNDS):
        scored = links.withColumn("kind_no", F.col("seed_kind")).withColumn("score", F.lit(1.0))
        if found is not None:
            more = found.select("value", F.col("kind_no").alias("found_kind"), F.col("score").alias("found_score"))
            scored = links.join(more, "value", "left").select(
                "context",
                F.coalesce("seed_kind", "found_kind").alias("kind_no"),
                F.when(F.col("seed_kind").isNotNull(), 1.0).otherwise(F.col("found_score")).alias("score"),
            )
        of_kind = [F.sum(F.when(F.col("kind_no") == k, F.col("score")).otherwise(0.0)) for k in range(len(KINDS))]
        sums = F.array_max(F.array(*[F.struct(s.alias("sum"), F.lit(k).alias("kind_no")) for k, s in enumerate(of_kind)]))
        known = F.sum(F.when(F.col("kind_no").isNotNull(), F.col("score")).otherwise(0.0))
        reliable = materialize(
            scored.groupBy("context")
            .agg(sums.alias("best"), known.alias("known"), F.count(F.lit(1)).alias("n"))
            .select("context", "best.kind_no", "best.sum", "known", "n")
            .filter((F.col("sum") >= MIN_VALUES) & (F.col("sum") >= MIN_PURITY * F.col("known")))
            .filter(is_telling(F.col("sum"), F.col("n")))
            .select("context", "kind_no", "sum", "n")
        )
        after_one, after_two = (F.sum(F.when(c, F.col("places")).otherwise(0)) for c in (~pair, pair))
        found = materialize(
            unknown.join(reliable, "context")
            .groupBy("value", "kind_no")
            .agg(F.greatest(after_one, after_two).alias("told"))
            .join(all_places, "value")
            .select("value", "kind_no", (F.col("told") / F.col("all_places")).alias("score"))
            .filter(F.col("score") >= MIN_SCORE)
            .groupBy("value")
            .agg(F.max_by("kind_no", "score").alias("kind_no"), F.max("score").alias("score"))
        )
        if found.isEmpty():
            break
    return found.select("value", "kind_no"), reliable


def plain_words(docs: DataFrame) -> DataFrame:
    """``key, start, end, value, one, two``: words without digits, and the one and two words before each."""
    pieces = docs.select(
        document_key(F.col("doc_id"), F.col("text")).alias("key"), F.split("text", r"(?<=\s)(?=\S)", -1).alias("pieces")
    )
    pieces = pieces.withColumn("lengths", F.transform("pieces", lambda p: F.length(p)))
    pieces = pieces.withColumn("starts", earlier_total(F.col("lengths")))
    pieces = pieces.withColumn("words", F.transform("pieces", lambda p: F.rtrim(p, F.lit(WHITE))))

    # An array used once inside the function would be computed again for every word, so the starts come with the words.
    def placed(at: Column, i: Column) -> Column:
        word = at["words"]
        bare = F.ltrim(word, F.lit(OPENING))
        start = at["starts"] + F.length(word) - F.length(bare)
        one = F.lower(F.get("words", i - 1))
        two = F.concat(F.lower(F.get("words", i - 2)), F.lit(" "), one)
        return F.struct(start.alias("start"), F.rtrim(bare, F.lit(CLOSING)).alias("value"), one.alias("one"), two.alias("two"))

    words = pieces.select("key", F.inline_outer(F.transform(F.arrays_zip("starts", "words"), placed))).filter("value != '' AND NOT value RLIKE '[0-9@]'")
    return words.withColumn("end", F.col("start") + F.length("value"))


def learn_plain_words(docs: DataFrame, reliable: DataFrame) -> DataFrame:
    """``key, start, kind_no, end``: plain words that the contexts in ``reliable`` mark as personal data.

    The contexts go to every task if there are at most ``FEW_CONTEXTS``. Otherwise the words are sent to them.
    """
    last_words = reliable.select(F.element_at(F.split("context", " "), -1).alias("one")).distinct()
    told_by = reliable
    if reliable.count() <= FEW_CONTEXTS:
        told_by, last_words = F.broadcast(reliable), F.broadcast(last_words)
    words = plain_words(docs)
    after = words.join(last_words, "one", "left_semi").select("key", "start", "end", "value", F.explode(F.array("one", "two")).alias("context"))
    after = materialize(after.join(told_by, "context"))
    plain = after.groupBy("context", "value").agg(F.lit(1).alias("one")).groupBy("context").agg(F.count("one").alias("plain"))
    telling = reliable.join(plain, "context").filter(is_telling(F.col("sum"), F.col("n") + F.col("plain")))
    told = materialize(after.join(telling.select("context"), "context", "left_semi").select("key", "start", "kind_no", "end", "value").distinct())
    if told.isEmpty():
        return told.drop("value")
    all_places = words.groupBy("value").agg(F.count(F.lit(1)).alias("all_places"))
    likely = (
        told.groupBy("value", "kind_no")
        .agg(F.count(F.lit(1)).alias("told"))
        .join(all_places, "value")
        .filter(F.col("told") >= MIN_SCORE * F.col("all_places"))
    )
    return told.join(likely.select("value", "kind_no"), ["value", "kind_no"], "left_semi").select("key", "start", "kind_no", "end")


def document_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart even where ids are null or repeated; equal rows share a key."""
    return F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), text))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, key, seeds, learned``: spans of every document as arrays of ``(start, kind_no, end)``."""
    texts = id_and_text(docs, id_col, text_col)
    scanned = seed_spans(texts).withColumn("key", document_key(F.col("doc_id"), F.col("text")))
    scanned = materialize(scanned.select("doc_id", "key", "seeds", "candidates"))
    spans = scanned.select("key", F.explode(F.concat("seeds", "candidates")).alias("span")).select("key", "span.*")
    candidates = spans.filter("kind_no IS NULL").drop("kind_no")
    values, reliable = learn_values(spans)
    learned = candidates.join(values, "value").select("key", "start", "kind_no", "end")
    if not reliable.isEmpty():
        learned = learned.unionAll(learn_plain_words(texts, reliable))
    learned = (
        learned.groupBy("key", "kind_no", "start")
        .agg(F.max("end").alias("end"))  # of spans with one start the longest
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind_no", "end"))).alias("learned"))
    )
    plain = F.transform("seeds", lambda s: F.struct(s["start"], s["kind_no"], s["end"]))
    none = F.array().cast("array<struct<start:int,kind_no:int,end:int>>")
    return scanned.join(learned, "key", "left").select("doc_id", "key", plain.alias("seeds"), F.coalesce("learned", none).alias("learned"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind_no"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets. Overlapping spans become one, named by the first."""
    found = find_spans(docs, id_col, text_col).select("key", F.array_sort(F.concat("seeds", "learned")).alias("spans"))
    found = found.filter(F.size("spans") > 0).dropDuplicates(["key"])
    found = found.withColumn("ends", F.transform("spans", lambda s: s["end"]))
    found = found.withColumn("covered", earlier_total(F.col("ends"), lambda a, x: F.greatest(a, x))).drop("ends")
    kind = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col("row")[text_col]

    # Cutting costs the way from the start of a text, so a block's stretch is cut first, and its pieces from that.
    def stretch(b: Column) -> Column:
        spans = F.arrays_zip(*[F.slice(c, b * BLOCK + 1, F.lit(BLOCK)).alias(c) for c in ("spans", "covered")])
        start = F.get("covered", b * BLOCK)
        length = F.greatest(F.lit(0), F.element_at(spans, -1)["spans"]["start"] - start)
        return F.struct(spans.alias("spans"), start.alias("start"), F.substring(text, start + 1, length).alias("text"))

    def redacted_stretch(at: Column) -> Column:
        def piece(x: Column) -> Column:
            span, covered = x["spans"], x["covered"]
            kept = F.substring(at["text"], covered - at["start"] + 1, span["start"] - covered)
            return F.when(span["start"] >= covered, F.concat(kept, F.get(kind, span["kind_no"]))).otherwise("")

        return F.array_join(F.transform(at["spans"], piece), "")

    stretches = F.transform(in_blocks(F.col("spans"), F.lit(BLOCK)), stretch)
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    redacted = F.concat(
        F.array_join(F.transform(stretches, redacted_stretch), ""), F.substring(text, last + 1, F.length(text))
    )
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        document_key(docs[id_col], F.coalesce(docs[text_col], F.lit(""))).alias("key"),
    )
    return keyed.join(found, "key", "left").select(
        *[(F.when(F.col("spans").isNull(), text).otherwise(redacted) if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )
