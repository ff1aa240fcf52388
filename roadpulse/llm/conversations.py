"""Repair of conversations whose turns are broken or out of order.

A conversation should read: at most one system turn, then pairs of a user turn
and an assistant turn. A generalised LR parser reads its turns and may also
delete a turn, give it another role or insert an empty one, each at a price. Its
stack is a graph: every way to read the turns so far that leads to the same top
shares that top, and of those ways only the cheapest goes on (of equally cheap
ones the one whose edits come first in the alphabet). The grammar is regular
above its pairs, so four tops are all there are, and a conversation of any length
is read once from front to back.

Turns are shuffled and sorted by Spark and read as a stream, one conversation at
a time. A conversation comes back as one row.

Defined cases: turns follow their number, those without one first, equal ones by
role and text; a null role or text reads as one space; a turn without text, or
one that repeats an earlier role and text, has to go; one with an unknown or empty
role goes or gets another; a conversation of which
nothing stays is empty; rows without a conversation id form one conversation; an
empty table gives an empty result; other columns are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# The tops of the stack, and where a turn leads from each. An assistant turn
# completes a pair, which is reduced at once: what lies below it stays the same.
START, AFTER_SYSTEM, AFTER_USER, AFTER_PAIR = range(4)
GOTO = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_PAIR},
    AFTER_PAIR: {"u": AFTER_USER},
}
COMPLETE = (START, AFTER_PAIR)
# The one role besides system that each top allows next.
WANTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_PAIR: "user"}

LEGAL_NEIGHBOURS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_LAST_SIGN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
OUTPUT_BYTES = 8 << 20

Tops = dict[int, tuple[int, str]]


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text), if any."""
    seen, found = set(), []
    for role, text in turns:
        last = _LAST_SIGN.search(text)
        own = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        found.append(BLANK if last is None else DUPLICATE if own in seen else TRUNCATED if last[1] not in ".!?" else None)
        seen.add(own)
    return found


def _offer(tops: Tops, top: int, cost: int, edits: str) -> None:
    if top not in tops or (cost, edits) < tops[top]:
        tops[top] = cost, edits


def _with_insertions(tops: Tops) -> Tops:
    """The tops that are also reached by inserting turns; a third in a row would
    only lead back."""
    for _ in range(2):
        for top, (cost, edits) in list(tops.items()):
            _offer(tops, GOTO[top][WANTED[top][0]], cost + INSERT_COST, edits + INSERT)
    return tops


def cheapest_edits(turns: list[tuple[str, str]], found: list[str | None]) -> tuple[int, str]:
    """The least cost that makes the turns a conversation, and its edits."""
    tops, settled = _with_insertions({START: (0, "")}), []
    for count, ((role, _), fault) in enumerate(zip(turns, found), 1):
        after: Tops = {}
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for top, (cost, edits) in tops.items():
            _offer(after, top, cost + DELETE_COST, edits + DELETE)
            if fault not in (BLANK, DUPLICATE):
                if role[:1] in GOTO[top]:
                    _offer(after, GOTO[top][role[:1]], cost + more, edits + KEEP)
                _offer(after, GOTO[top][WANTED[top][0]], cost + more + REROLE_COST, edits + REROLE)
        tops = _with_insertions(after)
        if count % 1000 == 0:
            # What all tops share is settled, so edits stay short however long the conversation.
            first, last = min(e for _, e in tops.values()), max(e for _, e in tops.values())
            same = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
            settled.append(first[:same])
            tops = {top: (cost, edits[same:]) for top, (cost, edits) in tops.items()}
    cost, edits = min(tops[top] for top in COMPLETE if top in tops)
    return cost, "".join(settled) + edits


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) of the repaired conversation."""
    out, top, rest = [], START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit != DELETE:
            out.append((role if edit == KEEP else WANTED[top], text))
            top = GOTO[top][out[-1][0][0]]
    return out


def repair(turns: list[tuple[str, str]]) -> tuple:
    """blank, duplicate, truncated, illegal, cost, audit and repaired turns."""
    found = faults(turns)
    illegal = sum(a[0][:1] + b[0][:1] not in LEGAL_NEIGHBOURS for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(turns, found)
    return (*(found.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, apply_edits(turns, audit))


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: id, gaps in the turn numbers, turns found blank,
    duplicate or truncated, illegal neighbours, the cost of the repair, its edits
    as letters in order (`audit`), and the repaired turns (role, text)."""
    space = F.lit(" ")
    source = rows.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
                         F.coalesce(role_column, space).alias("role"), F.coalesce(text_column, space).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = (f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "audit string, turns array<struct<role:string,text:string>>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(id, turn numbers, (role, text) pairs) of each conversation."""
        own, numbers, turns = None, [], []
        for batch in batches:
            for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if turns and conv != own:
                    yield own, numbers, turns
                    numbers, turns = [], []
                own = conv
                numbers.append(turn)
                turns.append((role, text))
        if turns:
            yield own, numbers, turns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, held = [], 0
        for own, numbers, turns in read(batches):
            known = {n for n in numbers if n is not None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            done.append((own, gaps, *repair(turns)))
            held += sum(len(text) for _, text in turns) + 1000
            if held > OUTPUT_BYTES:
                yield batch_of(done)
                done, held = [], 0
        if done:
            yield batch_of(done)

    types = [to_arrow_type(source.schema["id"].dataType), *[pa.int64()] * 6, pa.string(),
             pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]

    def batch_of(done: list[tuple]) -> pa.RecordBatch:
        values = [list(column) for column in zip(*done)]
        values[-1] = [[{"role": r, "text": t} for r, t in turns] for turns in values[-1]]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

    ordered = source.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(run, columns).withColumnRenamed("id", id_column)
