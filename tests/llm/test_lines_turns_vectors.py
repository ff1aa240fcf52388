"""Shared lines, conversation repair and hard negatives against plain versions of
what they compute. All texts, turns and vectors are made up for the tests."""

import collections
import itertools
import math
import random
import re

import pytest

from roadpulse.llm import conversations, hard_negatives, line_dedup

WHITE = " \t\n\v\f\r"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _without_shared(texts, min_length, min_documents):
    """{id: remaining text} by plain counting; ids may repeat."""
    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[_lower(line.strip(WHITE))].add(i)
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(k := _lower(x.strip(WHITE))) < min_length
                or len(holders[k]) < min_documents or max(holders[k]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines_go_but_for_one_document(spark):
    pick = random.Random(3)
    pool = ["Élan vital " * 2, "  A Menu | Of | Links ", "a menu | of | links\r", "short", "", "x" * 9, " wide space here", "ÀB" * 5]
    texts = [(i, "\n".join(pick.choice(pool) for _ in range(pick.randrange(1, 9)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\n\n"), (None, "a menu | of | links"), (5, "a menu | of | links\nother version"), texts[7], (63, "z" * 100_000)]
    rows = [(i, t, "extra", 1) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, lines int").repartition(3)
    got = [(r["doc"]["doc_id"], r["n_lines"], r["n_dropped"], r["remaining_text"]) for r in
           line_dedup.drop_shared_lines(docs, min_length=9, min_documents=4).collect()]
    assert sorted(got, key=repr) == sorted(_without_shared(texts, 9, 4), key=repr)
    assert any(n for _, _, n, _ in got)
    assert line_dedup.drop_shared_lines(docs.limit(0)).collect() == []


def _cheapest_by_trying(turns):
    """The least (cost, edits) over all edits with at most two insertions in a row."""
    seen, choices = [], []
    for role, text in turns:
        inside = text.strip(WHITE)
        gone = not inside or (role, text) in seen
        more = 0 if gone or inside[-1] in ".!?" else 3
        seen.append((role, text))
        own = [("D", 4, "")]
        if not gone:
            own += [("K", more, role[:1] or "?"), ("R", more + 3, "u"), ("R", more + 3, "a")]
        choices.append(own)
    added = [("I" * n, 3 * n, "".join(x)) for n in range(3) for x in itertools.product("ua", repeat=n)]
    best = None
    for edits in itertools.product(*itertools.chain(*[[added, c] for c in choices]), added):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            found = sum(e[1] for e in edits), "".join(e[0] for e in edits)
            best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_cheapest_there_are(spark):
    pick, rows, expected = random.Random(4), [], {}
    for conv in range(150):
        turns = [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " ", ""]),
                  pick.choice(["Yes.", "No!", "cut off", " \t", "Well?\n", ""])) for _ in range(pick.choice([1, 2, 3, 3]))]
        expected[conv] = _cheapest_by_trying(turns)
        rows += [(conv, n, role, text, "x") for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, cost string").repartition(3)
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert {c: (r["cost"], r["audit"]) for c, r in got.items()} == expected
    for r in got.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in r["turns"]))


def test_conversation_faults_and_order(spark):
    rows = [("a", 3, "assistant", "Fine."), ("a", 1, "user", "How are you?"), ("a", 7, "user", "And"), ("a", 7, "assistant", None),
            ("a", None, "system", "Be kind."), ("b", None, None, None), (None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair_conversations(table).collect()}
    assert tuple(got["a"])[1:8] == (4, 1, 0, 1, 1, 8, "KKKDD")
    assert [tuple(t) for t in got["a"]["turns"]] == [("system", "Be kind."), ("user", "How are you?"), ("assistant", "Fine.")]
    assert tuple(got["b"])[1:] == (0, 1, 0, 0, 0, 4, "D", []) and got[None]["audit"] == "KK"
    assert conversations.repair_conversations(table.limit(0)).collect() == []


def test_long_conversation_keeps_its_edits(spark):
    turns = [("user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(5000)]
    turns[2500:2501] = []
    cost, audit = conversations.cheapest_edits(turns, conversations.faults(turns))
    assert cost == 3 and len(audit) == 5000 and audit.count("I") == 1
    assert len(conversations.apply_edits(turns, audit)) == 5000


def _mined(rows, every=10):
    """Hard negatives by comparing every anchor with every row."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, own in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in usable)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            near = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(near, 1)]
    return out


@pytest.mark.parametrize("block, part", [(20_000, 50_000), (7, 100)])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block, part):
    pick = random.Random(6)
    centres = [[pick.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, pick.randrange(4), [0.5 * c + pick.gauss(0, 0.4) for c in pick.choice(centres)]) for i in range(400)]
    rows += [(400 + i, i % 4, [0.25] * 8) for i in range(60)] + [(460, 1, [0.0] * 8), (470, 2, [-0.001] * 8)]
    rows += [(480, None, [1.0] * 8), (490, 1, None), (500, 1, [1.0, None] * 4), (510, 2, [float("nan")] * 8), (520, 3, [float("inf")] * 8), (530, 1, [])]
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string").repartition(4)
    exact = [(r["vec_id"], r["label"], r["embedding"]) for r in table.collect()]
    got = hard_negatives.mine_hard_negatives(table, table["vec_id"] % 10 == 0, block_anchors=block)
    assert sorted(map(tuple, got.collect())) == sorted(_mined(exact))
    assert hard_negatives.mine_hard_negatives(table.limit(0), table["vec_id"] % 10 == 0).collect() == []
