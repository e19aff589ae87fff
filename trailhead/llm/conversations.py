"""Repair of conversations whose messages are missing, blank, repeated, cut off or out of turn."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.tables import batches_of, limit_batches, rows_of, stored

# What was said last: the states of the grammar (s?(ua)+)? over role initials. It ends in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
INITIALS = b"sua"
LEGAL = {b"su", b"ua", b"au"}
# A message is one letter: 4 times the place of its role's initial in INITIALS (3 if not there), plus its fault.
FINE, CUT, BLANK, REPEATED = range(4)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
NEVER = 1 << 60
SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long"


def state_of(initial: bytes) -> int:
    return INITIALS.find(initial) + 1 if initial else START


def signature(messages: Iterable[tuple[int | None, bytes, bytes]]) -> tuple:
    """The gaps, faults and signature of one conversation's messages (turn, role, text), which come in order.

    A message has its first fault only: blank, a repeat of an earlier one, or cut off before a full stop.
    """
    letters, seen, counts = bytearray(), set(), [0, 0, 0, 0]
    first = last = None
    turns = illegal = 0
    before = None
    for turn, role, text in messages:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        said, words = xxhash.xxh3_128_digest(role + b"\0" + text), text.strip()
        fault = BLANK if not words else REPEATED if said in seen else CUT if words[-1:] not in b".!?" else FINE
        seen.add(said)
        counts[fault] += 1
        initial = role[:1]
        illegal += before is not None and before + initial not in LEGAL
        before = initial
        letters.append(ord("a") + 4 * ((state_of(initial) - 1) % 4) + fault)
    gaps = 0 if first is None else last - first + 1 - turns
    return gaps, counts[BLANK], counts[REPEATED], counts[CUT], illegal, letters.decode()


def signatures(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Signatures of conversations, whose rows (conversation, part, turn, role, text) follow each other in order."""
    found = (
        (conversation, *signature((turn, role, text) for _, part, turn, role, text in rows if part))
        for conversation, rows in groupby(rows_of(batches), itemgetter(0))
    )
    return batches_of(found, schema)


class Endings:
    """An automaton of signatures that share their endings, for signatures that come reversed and in order.

    A node stands for an ending; for every state of the grammar it has the cost to go and the best next edit, so that
    the best edits of all conversations with that ending are one path from it. Only the nodes of the last signature
    are held: in sorted order, nothing returns to the others. Of equally cheap edits the first by name is the best,
    which makes the whole path the first by name, as each edit leads to one state.
    """

    def __init__(self):
        self.costs = array("q", [0, 2 * INSERT, INSERT, 0])
        self.edits = bytearray(b" II ")
        self.letters = ""

    def _add(self, letter: str) -> None:
        after = self.costs[-4:]
        role, fault = divmod(ord(letter) - ord("a"), 4)
        own, bound, extra = role + 1, fault in (BLANK, REPEATED), CUT_OFF * (fault == CUT)
        best = []
        for state in range(4):
            ways = [(DELETE + after[state], b"D")]
            if not bound:
                ways.append((REROLE + extra + after[NEXT[state]], b"R"))
                if own == NEXT[state] or (own, state) == (SYSTEM, START):
                    ways.append((extra + after[own], b"K"))
            best.append(min(ways))
        # At most two messages are ever inserted in a row: after both a user's and an assistant's, nothing is gained.
        for state in (USER, ASSISTANT):
            best[state] = min(best[state], (INSERT + best[NEXT[state]][0], b"I"))
        for state in (START, SYSTEM):
            best[state] = min(best[state], (INSERT + best[USER][0], b"I"))
        self.costs.extend(cost for cost, _ in best)
        self.edits += b"".join(edit for _, edit in best)

    def plan(self, letters: str) -> tuple[int, str]:
        """The cost and the names of the cheapest edits of a signature, given reversed."""
        shared = len(commonprefix([self.letters, letters]))
        del self.costs[4 * (shared + 1) :], self.edits[4 * (shared + 1) :]
        for letter in letters[shared:]:
            self._add(letter)
        self.letters = letters
        audit, at, state = bytearray(), len(letters), START
        while (edit := self.edits[4 * at + state]) != ord(" "):
            audit.append(edit)
            if edit == ord("K"):
                state = (ord(letters[at - 1]) - ord("a")) // 4 + 1
            elif edit != ord("D"):
                state = NEXT[state]
            at -= edit != ord("I")
        return self.costs[4 * len(letters)], audit.decode()


def plans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    return batches_of(((letters, *endings.plan(letters)) for (letters,) in rows_of(batches)), schema)


def repaired(audit: str, messages: Iterator[tuple[bytes, bytes]]) -> Iterator[tuple[bytes, bytes]]:
    """The messages (role, text) that a conversation has after the edits of ``audit``."""
    state = START
    for edit in audit:
        role, text = (ROLES[NEXT[state]], b"") if edit == "I" else next(messages)
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES[NEXT[state]]
        state = state_of(role[:1])
        yield role, text


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[tuple[bytes, bytes]]]]:
    """Each conversation's summary row and repaired messages; the summary comes before the messages."""
    for _, rows in groupby(rows_of(batches), itemgetter(0)):
        summary = next(rows)
        yield summary, repaired(summary[-1], ((row[3], row[4]) for row in rows))


def repaired_messages(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    made = (
        (summary[0], place, role.decode(), text.decode())
        for summary, messages in _edited(batches) for place, (role, text) in enumerate(messages)
    )
    return batches_of(made, schema)


def repaired_digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def digest(messages):
        sha = hashlib.sha256()
        for place, (role, text) in enumerate(messages):
            sha.update((b"\n" if place else b"") + role + b":" + text)
        return sha.hexdigest()

    return batches_of(((summary[0], *summary[5:], digest(messages)) for summary, messages in _edited(batches)), schema)


def _in_order(messages: DataFrame) -> DataFrame:
    """Rows of each conversation together: what is said about it (part 0), then its messages in order (part 1)."""
    limit_batches(messages.sparkSession)
    return messages.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")


def _map(rows: DataFrame, function, columns: str) -> DataFrame:
    """``function`` over the rows of each task; ``columns`` follow the conversation's id."""
    from pyspark.sql.pandas.types import to_arrow_schema

    made = rows.sparkSession.createDataFrame([], f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {columns}").schema
    schema = to_arrow_schema(made)
    return rows.mapInArrow(lambda batches: function(batches, schema), made)


def _messages(conversations: DataFrame, known: DataFrame | None) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).cast("binary").alias(name)
    messages = conversations.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), text("role"), text("text"))
    if known is None:
        return messages
    return messages.unionByName(known.select("conv_id", F.lit(0).alias("part")).distinct(), allowMissingColumns=True)


def plan_repairs(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: turn numbers that are missing within
    the conversation, messages by their first fault, neighbours whose roles may not follow each other, and the edits,
    one letter each: Keep, Rerole to user or assistant (2), Delete (3, the only one for blank and repeated messages) and
    Insert an empty message (2); keeping a message that is cut off costs 1. A repaired conversation is empty, or has user
    and assistant in turns, from the user to the assistant, after a system message or none.

    Messages are ordered by turn, null first, then by role and text. Null roles and texts count as a space. Repeated rows
    are repeated messages. Conversations of ``known`` (column ``conv_id``) without a message have zeros and no edits.
    Rows without a ``conv_id`` are one conversation. No rows in, none out. A task reads its conversations message by
    message, so that one of any length fits in memory, but for a letter and a digest per message.
    """
    found = _map(_in_order(_messages(conversations, known)), signatures, f"{SUMMARY}, signature string")
    found = stored(found.withColumn("ending", F.reverse("signature")).drop("signature"), "signatures")
    ordered = found.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    schema = pa.schema([("ending", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    planned = ordered.mapInArrow(lambda batches: plans(batches, schema), "ending string, cost long, audit string")
    return found.join(stored(planned, "plans"), "ending").drop("ending")


def _planned(conversations: DataFrame, known: DataFrame | None) -> DataFrame:
    plan = plan_repairs(conversations, known).withColumn("part", F.lit(0))
    columns = ["conv_id", "part", "turn", "role", "text", *[c for c in plan.columns if c not in ("conv_id", "part")]]
    return _in_order(_messages(conversations, None).unionByName(plan, allowMissingColumns=True).select(columns))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired messages of all conversations, ``conv_id, place, role, text``, by the edits of ``plan_repairs``."""
    return _map(_planned(conversations, None), repaired_messages, "place long, role string, text string")


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The rows of ``plan_repairs`` with ``repaired_sha256``, the digest of the repaired ``role:text`` lines."""
    columns = f"{SUMMARY}, cost long, audit string, repaired_sha256 string"
    return _map(_planned(conversations, known), repaired_digests, columns)
