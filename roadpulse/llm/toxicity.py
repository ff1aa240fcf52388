"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are read as symbols: abusive words, whose weights are learned from
labelled texts, and short lists of words that address someone, negate, report
speech, or make up a threat. One small transducer each follows negation (for
the next few words), reported speech and address (to the end of the clause).
Two more accept clauses: an insult is an abusive word and someone addressed, in
either order; a threat is a speaker, an intent, a harm and a target, so it is
found where each word alone is harmless. Composed, the five say in which of
eight settings abuse stands; its weight is added to that setting, and that of
accepted clauses to a sum of its own. A logistic regression, learned on the
same rows, turns the sums into a score, so negated or reported abuse counts for
what it proved to be worth.

A word counts as often as it stands between different neighbours, so copies of
one text teach no more than one. Training draws a bounded sample of labelled rows.

Defined cases: a null or empty text gets the score of a text without any
match; ties at the decision bound count as toxic; labels that are null are not
learned from; where all labels agree every score is theirs, and 0 where there are none;
every row gives one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_texts, written

TRAINING_ROWS = 10_000
LEAST_CONTEXTS = 5
LEAST_WEIGHT = 2.0
OTHER, ABUSE, TARGET, NEGATION, REPORT, SPEAKER, INTENT, OWN_INTENT, HARM, AIMED_HARM = SYMBOLS = range(10)
NEGATION_REACH = 3
SETTINGS = 8
# What a threat of ordinary words weighs, as the logarithm of a ratio like the learned weights.
THREAT_WEIGHT = 6.0

# Words that address someone, negate, or report what others said.
TARGETS = "you your youre he she they them du dich ihr sie tu te vous toi ils elles tú usted ustedes ellos euch".split()
NEGATIONS = "not no never nobody isnt arent wasnt dont doesnt didnt wont cant aint nicht kein keine nie ne pas jamais nunca tampoco".split()
REPORTS = "said says say called calls wrote quoted claimed sagte nannte schrieb disait appelait dijo llamó".split()
# Words of threats: who speaks, what they announce (some verb forms name the speaker too), and the harm (some
# forms name the target too).
SPEAKERS = "i we ich wir je nous yo nosotros".split()
INTENTS = "will ll gonna going shall werde werden vais allons".split()
OWN_INTENTS = "voy vamos".split()
HARMS = ("hurt harm kill murder beat stab shoot strangle choke punch torture töten umbringen schlagen verletzen erschießen "
         "verprügeln tuer frapper blesser étrangler matar golpear herir lastimar").split()
AIMED_HARMS = "matarte golpearte herirte lastimarte pegarte mataros".split()

_TEXT = bytes(46 if b in b"!?;\n:" else b + 32 if 65 <= b <= 90 else b if b == 46 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def clauses(text: bytes) -> list[list[bytes]]:
    """The words of each clause, in lower case (A-Z). A negation hidden in a verb,
    as in aren't, is a word of its own."""
    plain = text.lower().replace("’".encode(), b"'").replace(b"n't", b" not ")
    return [c.split() for c in plain.translate(_TEXT).split(b".")]


def compose(machines: list[dict[tuple[int, int], int]]) -> tuple[dict, list[tuple[int, ...]]]:
    """The product of transducers that read the same symbols: (state, symbol)
    to state, and the component states that each state stands for."""
    states, arcs = [(0,) * len(machines)], {}
    for state in states:
        for symbol in SYMBOLS:
            after = tuple(m[own, symbol] for m, own in zip(machines, state))
            if after not in states:
                states.append(after)
            arcs[states.index(state), symbol] = states.index(after)
    return arcs, states


def insults() -> dict[tuple[int, int], int]:
    """Accepts (state 3) once a target (1) and an abusive word (2) were read."""
    return {(s, x): s | (x == TARGET) | 2 * (x == ABUSE) for s, x in product(range(4), SYMBOLS)}


def threats() -> dict[tuple[int, int], int]:
    """Accepts (state 6) a speaker (2), then an intent (3), then a harm and a
    target in either order (4: harm read, 5: target read). State 1 has just
    read a target, which may stand before the verb that names the speaker. A
    negation on the way ends it."""
    arcs = {}
    for state, symbol in product(range(7), SYMBOLS):
        after = 0 if state == 1 else state
        if state == 6:
            after = 6
        elif symbol == NEGATION:
            after = 0
        elif symbol == OWN_INTENT and state < 3:
            after = 5 if state == 1 else 3
        elif state < 2:
            after = 2 if symbol == SPEAKER else int(symbol == TARGET)
        elif state == 2:
            after = 3 if symbol == INTENT else 2
        elif symbol == AIMED_HARM or (state, symbol) in ((4, TARGET), (5, HARM)):
            after = 6
        elif state == 3 and symbol in (HARM, TARGET):
            after = 4 if symbol == HARM else 5
        arcs[state, symbol] = after
    return arcs


def grammar() -> tuple[dict, list[tuple[int, bool, bool]]]:
    """The composed transducer, and for each state the setting (0 to 7) that it
    means and whether an insult and a threat are accepted."""
    negation = {(s, x): NEGATION_REACH if x == NEGATION else max(s - 1, 0)
                for s, x in product(range(NEGATION_REACH + 1), SYMBOLS)}
    report = {(s, x): int(s or x == REPORT) for s, x in product(range(2), SYMBOLS)}
    target = {(s, x): int(s or x == TARGET) for s, x in product(range(2), SYMBOLS)}
    arcs, states = compose([negation, report, target, insults(), threats()])
    return arcs, [(4 * (n > 0) + 2 * r + t, insult == 3, threat == 6) for n, r, t, insult, threat in states]


class ClauseScorer(dict):
    """Words as (symbol, weight), remembered up to a bound, and the sums of a text."""

    def __init__(self, lexicon: dict[bytes, float]):
        super().__init__()
        self.lexicon = lexicon
        self.fixed = {w.encode(): s for s, ws in (
            (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (SPEAKER, SPEAKERS), (INTENT, INTENTS),
            (OWN_INTENT, OWN_INTENTS), (HARM, HARMS), (AIMED_HARM, AIMED_HARMS)) for w in ws}
        self.arcs, self.states = grammar()

    def __missing__(self, word: bytes) -> tuple[int, float]:
        if len(self) >= 200_000:
            self.clear()
        weight = self.lexicon.get(word, 0.0)
        own = self[word] = (self.fixed.get(word, ABUSE if weight else OTHER), weight)
        return own

    def sums(self, text: bytes) -> list[float]:
        """Per setting the total weight, damped, then the strongest clause and
        the total of the clauses accepted as insults or threats."""
        totals, strongest, accepted = [0.0] * SETTINGS, 0.0, 0.0
        for clause in clauses(text):
            read = [self[w] for w in clause]
            if any(weight or symbol >= HARM for symbol, weight in read):
                state, score, threat = 0, 0.0, False
                for symbol, weight in read:
                    if weight:
                        totals[self.states[state][0]] += weight
                        score += weight
                    state = self.arcs[state, symbol]
                    if self.states[state][2] and not threat:
                        threat = True
                        # Labels may hold plain abuse only or addressed abuse only; a threat counts as both.
                        for setting in (self.states[state][0] & ~1, self.states[state][0] | 1):
                            totals[setting] += THREAT_WEIGHT
                        score += THREAT_WEIGHT
                strongest = max(strongest, score)
                if threat or self.states[state][1]:
                    accepted += score
        return [math.log1p(t) for t in (*totals, strongest, accepted)]


def learn_lexicon(train: DataFrame) -> dict[bytes, float]:
    """Weights of words from rows (text, toxic): the log ratio of their shares of
    contexts in toxic and in other texts. The rows bound how many there are."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for clause in clauses((text or "").encode()):
                    for before, word, after in zip([b"", *clause], clause, [*clause[1:], b""]):
                        place = xxhash.xxh3_64_intdigest(before + b" " + after) >> 1
                        seen.add((word, place, toxic))
            names, places, labels = zip(*seen) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(places, pa.int64()),
                                              pa.array(labels, pa.int32())], names=["word", "place", "toxic"])

    found = train.select("text", "toxic").mapInArrow(contexts, "word binary, place long, toxic int").distinct()
    counts = written(found.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")), "contexts")
    toxic, other = counts.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("c"), F.lit(0))).first()
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (other + 1))
    kept = counts.filter(F.col("t") >= LEAST_CONTEXTS).select("word", weight.alias("w")).filter(F.col("w") >= LEAST_WEIGHT)
    return {bytes(r["word"]): r["w"] for r in kept.collect()}


def _sums(docs: DataFrame, lexicon: dict[bytes, float], keep: list[str], text: str) -> DataFrame:
    scorers: list[ClauseScorer] = []

    def compute(texts: list[bytes]) -> list:
        if not scorers:
            scorers.append(ClauseScorer(lexicon))
        return [pa.array(map(scorers[0].sums, texts), pa.list_(pa.float64()))]

    return map_texts(docs, keep, text, "sums array<double>", compute)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[bytes, float], list[float], float]:
    """Lexicon, coefficients and intercept from rows (text, toxic 0 or 1), of
    which about `rows` at most are used, drawn by a hash of the text."""
    known = labelled.filter("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    sample = written(known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)), "toxic-sample")
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, count):
        return {}, [0.0] * (SETTINGS + 2), 40.0 if toxic else -40.0
    lexicon = learn_lexicon(sample)
    points = _sums(sample, lexicon, ["toxic"], "text").select(F.col("toxic").alias("label"), array_to_vector("sums").alias("features"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(points)
    return lexicon, model.coefficients.toArray().tolist(), float(model.intercept)


def score(docs: DataFrame, model: tuple[dict[bytes, float], list[float], float], keep: list[str],
          text_column: str = "text") -> DataFrame:
    """The `keep` columns with `score`, from 0 to 1."""
    lexicon, coefficients, intercept = model
    total = F.lit(intercept)
    for place, weight in enumerate(coefficients):
        total = total + F.col("sums")[place] * weight
    return _sums(docs, lexicon, keep, text_column).select(*keep, (1 / (1 + F.exp(-total))).alias("score"))
