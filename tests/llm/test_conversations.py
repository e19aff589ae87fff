"""Conversation repair against all possible edits of small conversations. All chat turns are made up for the tests."""

import hashlib
import random
import re
from itertools import groupby

from trailhead.llm.conversations import Endings, plan_repairs, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, part string, audit string"
SPACE = " \t\n\r\x0b\x0c"
GRAMMAR = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """The least (cost, audit) of all edits that give a legal sequence, with the messages that it leaves."""
    best = None
    ways = [(0, "", [], 0)]
    while ways:
        cost, audit, left, at = ways.pop()
        roles = "".join((role or "?")[0] for role, _ in left)
        if not re.fullmatch("s?(ua)*u?", roles) or (best and cost > best[0]):
            continue
        if at == len(messages):
            if GRAMMAR.fullmatch(roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, left
        else:
            role, text, fault = messages[at]
            ways.append((cost + 3, audit + "D", left, at + 1))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                ways.append((cost + cut, audit + "K", [*left, (role, text)], at + 1))
                ways += [(cost + 2 + cut, audit + "R", [*left, (r, text)], at + 1) for r in ("user", "assistant")]
        if not audit.endswith("III"):
            ways += [(cost + 2, audit + "I", [*left, (r, "")], at) for r in ("user", "assistant")]
    return best


def expected(rows, known):
    out = []
    space = lambda v: " " if v is None else v
    rows = sorted(((r[0], r[1], space(r[2]), space(r[3])) for r in rows),
                  key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    of = {c: list(g) for c, g in groupby(rows, key=lambda r: r[0])}
    for conv in sorted(known):
        own = of.get(conv, [])
        seen, messages, roles = set(), [], []
        for _, turn, role, text in own:
            words = text.strip(SPACE)
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            messages.append((role, text, fault))
            roles.append(role[:1])
        turns = {r[1] for r in own} - {None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        count = lambda name: sum(m[2] == name for m in messages)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, audit, left = cheapest(messages)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        out.append((conv, gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest))
    return out


def made_up(conversations, seed=3):
    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "", None, "tool"], ["Hi.", "Why?", "so", "é!", "", None, " \t", "x. "]
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randrange(6)):
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(roles), rng.choice(texts), "x", "y"))
    return rows


def test_equals_all_edits(spark):
    rows = made_up(150)
    known = spark.range(150).withColumnRenamed("id", "conv_id")
    got = repair_report(spark.createDataFrame(rows, SCHEMA), known)
    assert sorted(map(tuple, got.collect())) == expected(rows, range(150))


def test_repaired_messages_are_legal(spark):
    rows = made_up(60, seed=5)
    said = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect()
    for conv, own in groupby(said, key=lambda r: r["conv_id"]):
        own = list(own)
        assert GRAMMAR.fullmatch("".join(r["role"][0] for r in own))
        assert [r["place"] for r in own] == list(range(len(own)))


def test_long_conversation_and_no_rows(spark):
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", "", "") for t in range(20001) if t != 500]
    said = spark.createDataFrame(rows, SCHEMA)
    (plan,) = plan_repairs(said).collect()
    assert (plan["gaps"], plan["illegal"], plan["cost"]) == (1, 1, 4)
    assert len(plan["audit"]) == 20002 and plan["audit"].count("I") == 2
    assert plan_repairs(said.limit(0)).count() == 0 and repair_report(said.limit(0)).count() == 0


def test_endings_are_evaluated_once():
    endings = Endings()
    added, add = [], endings._add
    endings._add = lambda letter: (added.append(letter), add(letter))
    for letters in ["ie", "iei", "ieie", "iem"]:
        endings.plan(letters)
    assert "".join(added) == "ieiem"
