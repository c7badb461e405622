"""Conversations brought into a form that chat models can learn from, by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. A turn is kept, given another role or
deleted, and empty turns may be inserted. Blank and repeated turns must go.

The edits of a conversation are a shortest path through a lattice whose nodes are
a place between two turns and a state of the form (see ``NEXT``). An auction finds
it: each node has a price, at first too low. A path grows along arcs that cost
exactly what the prices say; where there is none, the node's price rises to
its cheapest arc and the path retreats by one node. Taken from the last turn to the first, every
node's price ends as its distance from the end. All cheapest paths then run along
arcs that cost the difference of their prices, and the one with the least letters is followed.

Turns are sorted over all tasks and cut into pieces, so a task never holds a whole
long conversation. Pieces of one conversation exchange only the prices and states
at their borders. A last pass feeds the repaired turns to a digest one by one.
That pass alone is sequential within a conversation, as its digest is.

Defined cases: nulls in role and text are one space; null turn numbers come first;
turns with equal numbers stay in the order of the table; null ids form one conversation.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize, stored

#: Most turns in a piece.
PIECE = 1 << 16
INITIALS = "sua"
ROLE_OF = {"u": "user", "a": "assistant"}
#: Initials that may follow each other, as four times the place of one and that of the next.
LEGAL = [4 * INITIALS.index(a) + INITIALS.index(b) for a, b in ("su", "ua", "au")]
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)
#: Which initials may come in each state, and the state after them.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The turn that a user or assistant role can continue each state with.
MADE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: What each state costs after the last turn, and the turns inserted for it.
END_PRICES = (0, 2 * INSERT, INSERT, 0)
END_TURNS = ("", "ua", "a", "")
#: More than the costs of two useful states can differ by.
FAR = 64

Arc = tuple[str, int, bool, int]  # letter, cost, whether it passes the turn, state


def arcs_of(code: int) -> list[list[Arc]]:
    """What can be done before or with a turn in each state, by letter. ``code`` is from ``turn_code``."""
    fault, initial = divmod(code, 4)
    found = []
    for state in NEXT:
        made = NEXT[state][MADE[state]]
        arcs = [("D", DELETE, True, state), ("I", INSERT, False, made)]
        if fault not in (BLANK, DUPLICATE):
            more = CUT_OFF if fault == TRUNCATED else 0
            kept = NEXT[state].get(INITIALS[initial]) if initial < len(INITIALS) else None
            arcs += [("K", KEEP + more, True, kept)] if kept is not None else []
            arcs.append(("R", REROLE + more, True, made))
        found.append(arcs)
    return found


def auction(arcs: list[list[Arc]], beyond: Sequence[int]) -> tuple[int, ...]:
    """The prices of the four states before a turn, given those ``beyond`` it."""
    prices = [min(beyond)] * len(arcs)
    settled: set[int] = set()
    for origin in range(len(arcs)):
        path = [origin]
        while path[-1] not in settled:
            state = path[-1]
            price, passes, target = min((cost + (beyond if passes else prices)[to], passes, to) for _, cost, passes, to in arcs[state])
            if prices[state] < price:
                prices[state] = price
                if len(path) > 1:
                    path.pop()
            elif passes:
                break
            else:
                path.append(target)
        settled.update(path)
    return tuple(prices)


class Lattice:
    """Finds the prices and edits of pieces, given as one code for each turn."""

    def __init__(self) -> None:
        self.arcs = [arcs_of(code) for code in range(16)]
        self.known: dict[tuple, tuple[int, ...]] = {}

    def prices(self, codes: bytes, beyond: Sequence[int]) -> list[tuple[int, ...]]:
        """The prices before each turn, and at last those after the piece."""
        found = [tuple(beyond)]
        for code in reversed(codes):
            least = min(found[-1])
            step = (code, *(p - least for p in found[-1]))  # equal turns with equal differences behind them are alike
            if step not in self.known:
                self.known[step] = auction(self.arcs[code], step[1:])
            found.append(tuple(p + least for p in self.known[step]))
        return found[::-1]

    def trace(self, codes: bytes, prices: list[tuple[int, ...]], state: int) -> tuple[list[str], int]:
        """For each turn the letters of the first cheapest path from ``state``, and the state after the piece."""
        letters = []
        for place, code in enumerate(codes):
            said, passed = "", False
            while not passed:
                letter, passed, state = next(
                    (letter, passes, to)
                    for letter, cost, passes, to in self.arcs[code][state]
                    if prices[place][state] == cost + prices[place + passes][to]
                )
                said += letter
            letters.append(said)
        return letters, state


def turn_code(role: Column, fault: Column) -> Column:
    """A turn's fault and role as a number below 16."""
    initial = F.instr(F.lit(INITIALS), F.substring(role, 1, 1)) - 1
    return fault * 4 + F.when((initial < 0) | (role == ""), len(INITIALS)).otherwise(initial)


def judged_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, row, role, text, fault, code``: every turn with the first fault that applies."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turns = stored(turns.withColumns({"digest": digest, "row": F.monotonically_increasing_id()}), "turns")
    # Copies are summed up before they meet, however many there are. The first stays.
    firsts = turns.groupBy("conv_id", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn", "row"))["row"].alias("row"))
    turns = turns.join(firsts.select("row", F.lit(True).alias("first")), "row", "left")
    bare = F.rtrim(F.translate("text", "\t\n\v\f\r", "     "))
    fault = (
        F.when(bare == "", BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.substring(bare, -1, 1).isin(*".!?"), TRUNCATED)
        .otherwise(FINE)
    )
    return turns.withColumn("fault", fault).withColumn("code", turn_code(F.col("role"), F.col("fault"))).drop("first")


def cut_pieces(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, rows, codes``: the turns of each conversation in order, in pieces that are numbered upwards."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        conversation, rows, codes = None, [], bytearray()
        for batch in batches:
            done = []
            for conv_id, row, code in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "row", "code"))):
                if rows and (conv_id != conversation or len(rows) == PIECE):
                    done.append((conversation, piece, rows, bytes(codes)))
                    piece, rows, codes = piece + 1, [], bytearray()
                conversation = conv_id
                rows.append(row)
                codes.append(code)
            conv_type = batch.column("conv_id").type
            if done:
                yield closed(done, conv_type)
        if rows:
            yield closed([(conversation, piece, rows, bytes(codes))], conv_type)

    def closed(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
        types = [conv_type, pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], ["conv_id", "piece", "rows", "codes"])

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "row", "code").orderBy("conv_id", "turn", "row")
    return ordered.select("conv_id", "row", "code").mapInArrow(cut, f"conv_id {conv_type}, piece long, rows array<long>, codes binary")


def border_states(pieces: DataFrame) -> DataFrame:
    """``piece, beyond, entry, last`` for conversations of several pieces: the prices after each piece, and its first state."""
    several = pieces.groupBy("conv_id").agg(F.collect_list("piece").alias("all")).filter(F.size("all") > 1)
    cut = pieces.join(several.select(F.explode("all").alias("piece")), "piece").select("conv_id", "piece", "codes")

    def crossed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice()
        for batch in batches:
            costs = []
            for codes in batch["codes"]:
                found = []
                for exit_state in NEXT:
                    prices = lattice.prices(codes, [0 if s == exit_state else FAR for s in NEXT])
                    for state in NEXT:
                        there = lattice.trace(codes, prices, state)[1] == exit_state
                        found.append(prices[0][state] if there else -1)
                costs.append(found)
            yield batch[["conv_id", "piece"]].assign(costs=costs)

    def priced(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ascending=False)
        beyond = [list(END_PRICES)]
        for costs in group["costs"]:
            beyond.append([min(costs[4 * e + s] + beyond[-1][e] for e in NEXT if costs[4 * e + s] >= 0) for s in NEXT])
        return group[["conv_id", "piece"]].assign(beyond=beyond[:-1], last=[True] + [False] * (len(group) - 1))

    def followed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice()
        for batch in batches:
            exits = []
            for codes, beyond in zip(batch["codes"], batch["beyond"]):
                prices = lattice.prices(codes, [int(p) for p in beyond])
                exits.append([lattice.trace(codes, prices, state)[1] for state in NEXT])
            yield batch.drop(columns="codes").assign(exits=exits)

    def entered(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece")
        entries = [START]
        for exits in group["exits"]:
            entries.append(int(exits[entries[-1]]))
        return group[["piece", "beyond", "last"]].assign(entry=entries[:-1])

    conv = f"conv_id {pieces.schema['conv_id'].dataType.simpleString()}"
    costs = cut.mapInPandas(crossed, f"{conv}, piece long, costs array<long>")
    prices = costs.groupBy("conv_id").applyInPandas(priced, f"{conv}, piece long, beyond array<long>, last boolean")
    exits = cut.join(prices.drop("conv_id"), "piece").mapInPandas(followed, f"{conv}, piece long, beyond array<long>, last boolean, exits array<int>")
    return exits.groupBy("conv_id").applyInPandas(entered, "piece long, beyond array<long>, last boolean, entry int")


def edited_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``cost``, ``audit``, ``illegal``, ``first``, ``final`` and, for each turn, ``before``, ``role`` and ``after``.

    ``role`` is the turn's new role, empty if it stays and null if the turn goes. ``before`` and ``after`` are inserted turns.
    """

    def inserted(roles: str) -> str:
        return "".join(f"\n{ROLE_OF[r]}:" for r in roles)

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice()
        for batch in batches:
            found = []
            for piece in batch.to_pylist():
                codes, state = piece["codes"], piece["entry"] or START
                last = piece["last"] is not False
                prices = lattice.prices(codes, piece["beyond"] or END_PRICES)
                letters, exit_state = lattice.trace(codes, prices, state)
                cost = prices[0][state] - (0 if last else prices[-1][exit_state])
                edits = []
                for code, said in zip(codes, letters):
                    before = ""
                    for _ in said[:-1]:
                        before += MADE[state]
                        state = NEXT[state][MADE[state]]
                    role = {"D": None, "K": "", "R": ROLE_OF[MADE[state]]}[said[-1]]
                    if role is not None:
                        state = NEXT[state][INITIALS[code % 4] if role == "" else MADE[state]]
                    edits.append({"before": inserted(before), "role": role, "after": ""})
                ending = END_TURNS[exit_state] if last else ""
                edits[-1]["after"] = inserted(ending)
                roles = [code % 4 for code in codes]
                illegal = sum(4 * a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                found.append((cost, "".join(letters) + "I" * len(ending), illegal, roles[0], roles[-1], edits))
            if found:
                added = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "piece", "rows")), *added.columns], ["conv_id", "piece", "rows", *names])

    names = ["cost", "audit", "illegal", "first", "final", "edits"]
    edit = pa.struct([("before", pa.string()), ("role", pa.string()), ("after", pa.string())])
    types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.list_(edit)]
    conv_type = pieces.schema["conv_id"].dataType.simpleString()
    return pieces.mapInArrow(
        edited,
        f"conv_id {conv_type}, piece long, rows array<long>, cost long, audit string, illegal long, first int, final int,"
        " edits array<struct<before: string, role: string, after: string>>",
    )


def digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of every conversation's repaired turns as lines of ``role:text``."""
    role = F.when(F.col("as_role") == "", F.col("role")).otherwise(F.col("as_role"))
    line = F.when(role.isNull(), "").otherwise(F.concat(F.lit("\n"), role, F.lit(":"), "text"))
    lines = turns.join(edits, "row").withColumn("lines", F.concat("before", line, "after"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, started = None, None, False
        for batch in batches:
            done = []
            for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("lines")):
                if digest is None or conv_id != conversation:
                    if digest is not None:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest, started = conv_id, hashlib.sha256(), False
                data = text.as_buffer().to_pybytes()
                digest.update(data if started else data[1:])  # no line feed before the first line
                started = started or bool(data)
            conv_type = batch.column("conv_id").type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (conv_type, pa.string()))], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], conv_type), pa.array([digest.hexdigest()])], names)

    names = ["conv_id", "repaired_sha256"]
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "row").select("conv_id", "lines")
    return ordered.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and its cheapest repair.

    ``gaps``: turn numbers missing between the first and last. ``blank``,
    ``duplicate``, ``truncated``: turns by their first fault. ``illegal``: pairs
    of neighbouring roles that can't follow each other. ``cost`` and ``audit``:
    the repair, as the first letters of delete, insert, keep and re-role.
    ``repaired_sha256``: the digest of the repaired turns.
    """
    turns = materialize(judged_turns(turns))
    pieces = materialize(cut_pieces(turns))
    borders = materialize(border_states(pieces))
    edited = materialize(edited_pieces(pieces.join(borders, "piece", "left")))

    def faults(kind: int) -> Column:
        return F.sum((F.col("fault") == kind).cast("long"))

    counts = (
        turns.groupBy("conv_id", "turn")
        .agg(faults(BLANK).alias("blank"), faults(DUPLICATE).alias("duplicate"), faults(TRUNCATED).alias("truncated"))
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        )
    )
    parts = F.array_sort(F.collect_list(F.struct("piece", "audit", "first", "final")))
    repairs = edited.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"), parts.alias("parts"))
    at_borders = F.transform(
        F.slice("parts", F.lit(2), F.size("parts")),
        lambda part, k: (~(4 * F.get("parts", k)["final"] + part["first"]).isin(*LEGAL)).cast("int"),
    )
    repairs = repairs.select(
        "conv_id",
        "cost",
        (F.col("illegal") + F.aggregate(at_borders, F.lit(0), lambda a, x: a + x)).alias("illegal"),
        F.array_join(F.transform("parts", lambda p: p["audit"]), "").alias("audit"),
    )
    edits = edited.select(F.explode(F.arrays_zip("rows", "edits")).alias("turn")).select(
        F.col("turn.rows").alias("row"), "turn.edits.before", F.col("turn.edits.role").alias("as_role"), "turn.edits.after"
    )
    # Grouped rather than joined, so that a null id meets itself.
    found = counts.unionByName(repairs, True).unionByName(digests(turns, edits), True)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return found.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in columns])
