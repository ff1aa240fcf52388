"""Removal of passages that repeat across a corpus.

From every sentence of a text starts one run, and at every sentence ends one:
the fewest consecutive sentences, two at least, that together hold 25 words or
more. Runs are hashed and joined globally; the first run of each text, by
document id and position, stays, and every sentence covered by a later one is
removed. The runs that start in a longer repeated passage cover it from its
first sentence on, those that end in it up to its last.

Only hashes and positions are joined, with partial counts before the shuffle,
so a passage that most documents share costs one row per document.

Defined cases: sentences end at ., ! or ? before white space, at the full stops
of other scripts, or at a line break; in scripts without spaces, such as
Chinese, Japanese and Thai, every character counts as a word; longer stretches without such an end, as in transcripts, are cut where
the hash of two neighbouring words says so, alike wherever they stand; a null or empty text has none; a text with fewer words than a run is
left alone; rows that share an id are read as one document when copies are
compared; rows without an id are left alone; an empty table gives an empty
result; all columns are returned unchanged but for the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_texts, written

RUN_WORDS = 25
RUN_SENTENCES = 2
LONG_SENTENCE = 40
CUT_EVERY = 6
# Full stops of other scripts, with the closing quotes and brackets behind them; no space need follow.
_STOPS = b"(?:" + "|".join("。！？｡।॥۔؟።။។").encode() + b")+(?:" + "|".join("」』）】》”’").encode() + b")*"
_SENTENCES = re.compile(rb"[^\n]*?[.!?]+(?:[ \t\r\f\v]+|\n+|$)|[^\n]+\n*|\n+")
_ALL_SENTENCES = re.compile(rb"[^\n]*?(?:[.!?]+(?:[ \t\r\f\v]+|\n+|$)|" + _STOPS + rb"(?:[ \t\r\f\v]+|\n+)?)|[^\n]+\n*|\n+")
# In UTF-8, the characters of scripts without spaces: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_SPACELESS = (rb"(?:\xe0[\xb8-\xbf]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x81-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xef[\xa4-\xab\xbd\xbe]"
              rb"|\xf0[\xa0-\xbf][\x80-\xbf])[\x80-\xbf]")
_CHARACTER = re.compile(_SPACELESS)
# Every such character and full stop starts with one of these bytes; most texts have none.
_OTHER_SCRIPT = re.compile(rb"[\xd6-\xe1\xe3-\xf0]")
_PLAIN_WORDS = re.compile(rb"\s*\S+\s*")
_WORDS = re.compile(rb"\s*(?:" + _SPACELESS + rb"|(?:(?!" + _SPACELESS + rb")\S)+)\s*")


def split_words(sentence: bytes) -> list[bytes]:
    """The words of a sentence; in scripts without spaces, its characters."""
    if not sentence.isascii() and _OTHER_SCRIPT.search(sentence):
        sentence = _CHARACTER.sub(rb" \g<0> ", sentence)
    return sentence.split()


def _parts(sentence: bytes) -> Iterator[bytes]:
    """A long sentence in parts of about CUT_EVERY words, cut by content."""
    words, start = (_WORDS if _OTHER_SCRIPT.search(sentence) else _PLAIN_WORDS).findall(sentence), 0
    for place in range(1, len(words)):
        if zlib.crc32(words[place - 1].strip() + b" " + words[place].strip()) % CUT_EVERY == 0:
            yield b"".join(words[start:place])
            start = place
    yield b"".join(words[start:])


def sentences(text: bytes) -> list[bytes]:
    """The text cut into sentences with the white space that follows them."""
    out: list[bytes] = []
    pattern = _ALL_SENTENCES if not text.isascii() and _OTHER_SCRIPT.search(text) else _SENTENCES
    for sentence in pattern.findall(text):
        if len(sentence) > 2 * LONG_SENTENCE and len(split_words(sentence)) > LONG_SENTENCE:
            out += _parts(sentence)
        else:
            out.append(sentence)
    return out


def runs(text: bytes, words: int = RUN_WORDS, least: int = RUN_SENTENCES) -> list[tuple[int, int, int]]:
    """(first sentence, last sentence, hash) of each run of the text."""
    parts = [(place, part) for place, part in enumerate(map(split_words, sentences(text))) if part]
    sizes = [len(part) for _, part in parts]

    def shortest(sizes: list[int]) -> Iterator[tuple[int, int]]:
        last, held = -1, 0
        for first, size in enumerate(sizes):
            while last + 1 < len(sizes) and (held < words or last - first + 1 < least):
                last += 1
                held += sizes[last]
            if held < words or last - first + 1 < least:
                return
            yield first, last
            held -= size

    end = len(parts) - 1
    found = {*shortest(sizes), *((end - last, end - first) for first, last in shortest(sizes[::-1]))}
    plain = [b" ".join(part) for _, part in parts]
    return [(parts[first][0], parts[last][0], xxhash.xxh3_64_intdigest(b" ".join(plain[first:last + 1])) - 2**63)
            for first, last in sorted(found)]


def repeated_sentences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       words: int = RUN_WORDS) -> DataFrame:
    """(id, removed): the sorted numbers of the sentences that lie in a run
    seen before, for each document that has any."""
    def compute(texts: list[bytes]) -> list:
        found = [runs(t, words) for t in texts]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("run", pa.int64())]))
        return [pa.array([[{"first": a, "last": b, "run": h} for a, b, h in own] for own in found], kind)]

    listed = map_texts(docs.filter(F.col(id_column).isNotNull()), [id_column], text_column,
                       "runs array<struct<first int, last int, run bigint>>", compute)
    spans = written(listed.select(F.col(id_column).alias("id"), F.explode("runs").alias("r")).select("id", "r.*"), "runs")
    repeated = written(spans.groupBy("run").agg(F.count("*").alias("uses"), F.min(F.struct("id", "first")).alias("kept"))
                       .filter("uses > 1").select("run", "kept"), "repeated-runs")
    later = spans.join(repeated, "run").filter(F.struct("id", "first") != F.col("kept"))
    covered = F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))))
    return later.groupBy(F.col("id").alias(id_column)).agg(covered.alias("removed"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             words: int = RUN_WORDS) -> DataFrame:
    """The rows as struct `doc` with n_sentences, n_removed and
    `remaining_text`; a null text stays null."""
    removed = written(repeated_sentences(docs, id_column, text_column, words), "removed")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
    marked = rows.join(removed.select(F.col(id_column).alias("__id"), "removed"), "__id", "left")

    @F.pandas_udf("n_sentences long, n_removed long, remaining_text string")
    def cut(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for own, numbers in zip(text, gone):
            parts = sentences((own or "").encode())
            if numbers is None:
                out.append((len(parts), 0, own))
            else:
                drop = set(numbers.tolist())
                out.append((len(parts), len(drop), b"".join(p for i, p in enumerate(parts) if i not in drop).decode()))
        return pd.DataFrame(out, columns=["n_sentences", "n_removed", "remaining_text"])

    return marked.select("doc", cut("__text", "removed").alias("cut")).select("doc", "cut.*")
