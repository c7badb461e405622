"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from keyflow.llm import conversation_repair


def cheapest(turns):
    """The cheapest edits of ``(role, text, fault)`` and the turns they leave, found turn by turn over all roles so far."""

    def offer(found, roles, option):
        state = "s" if roles == "s" else roles[-1:]
        if re.fullmatch("s?(ua)*u?", roles) and (state not in found or option[:2] < found[state][1][:2]):
            found[state] = (roles, option)

    reached = {"": ("", (0, "", ()))}
    for place in range(len(turns) + 1):
        for _ in range(4):  # inserted turns
            for roles, (cost, audit, kept) in list(reached.values()):
                for role in ("user", "assistant"):
                    offer(reached, roles + role[0], (cost + 5, audit + "I", (*kept, f"{role}:")))
        if place == len(turns):
            break
        role, text, fault = turns[place]
        following = {}
        for roles, (cost, audit, kept) in reached.values():
            offer(following, roles, (cost + 2, audit + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault == "truncated" else 0
            if role[:1]:
                offer(following, roles + role[:1], (cost + more, audit + "K", (*kept, f"{role}:{text}")))
            for other in ("user", "assistant"):
                offer(following, roles + other[0], (cost + more + 1, audit + "R", (*kept, f"{other}:{text}")))
        reached = following
    return min(option for roles, option in reached.values() if re.fullmatch("(s?(ua)+)?", roles))


def expected(turns):
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    ordered = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in ordered]
    seen, judged = set(), []
    for _, role, text in ordered:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [n for n, _, _ in ordered if n is not None]
    cost, audit, kept = cheapest(judged)
    roles = [r[:1] for r, _, _ in judged]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(kept).encode()).hexdigest(),
    )


@pytest.mark.parametrize("piece", [1 << 16, 1, 3])
def test_repair_is_the_first_of_the_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rng = random.Random(piece)
    chats = {}
    for chat in range(150):
        size = rng.randint(1, 9)
        numbers = rng.sample(range(-2, 20), size)
        if chat % 5 == 0:
            numbers[0] = None
        chats[chat if chat else None] = [
            (n, rng.choice(["user", "assistant", "system", "tool", "sage", None, ""]), rng.choice(["Yes.", "No!", "Cut", " \t", None, f"Turn {n}?\n"]))
            for n in numbers
        ]
    chats[500] = [(k, "user" if k % 3 else "assistant", f"Text {k // 2}.") for k in range(300)]
    rows = [(chat, *turn) for chat, turns in chats.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_conversations(frame).collect()}
    assert found == {chat: expected(turns) for chat, turns in chats.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversation_repair.repair_conversations(none).collect() == []
