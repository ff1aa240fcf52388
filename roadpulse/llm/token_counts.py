"""Token counts under a unigram vocabulary, without building the tokens.

The texts are split before each space mark, as unigram tokenizers do. An
Aho-Corasick automaton lists every vocabulary piece inside a word; a dynamic
program over its positions keeps the best score and the number of pieces of
the path behind it. Ties follow the tokenizer: a later candidate wins only if
its score is strictly higher, and longer pieces come first. A character that
no piece covers costs ten less than the lowest score and counts as one token
for each of its bytes, or, where the vocabulary has no byte pieces, one for
each run of such characters.

The scores are logarithms of how often each piece occurs in the documents: a
model file made for byte pairs holds merge ranks, which do not add up along a
path, so its own tokens are counted over all documents first.

Defined cases: a null or empty text has no tokens; a run of spaces gives one
word per space; every row gives one row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import map_texts

MEMO = 200_000
SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def read_pieces(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model file with their scores, by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


def split_words(text: str) -> list[str]:
    """The words between the spaces of a text, without their space marks."""
    marked = text.replace(" ", SPACE)
    return marked.removeprefix(SPACE).split(SPACE) if marked else []


def learn_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model file, by id, with the logarithm of
    their share of the tokens that the model cuts all documents into. What
    reaches the driver is one number per piece."""
    pieces = [piece for piece, _ in read_pieces(model_path)]
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    shared, space = docs.sparkSession.sparkContext.broadcast(model.serialized_model_proto()), model.piece_to_id(SPACE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        words: Counter[str] = Counter()
        uses: Counter[int] = Counter()

        def cut() -> None:
            for word, times in words.items():
                for piece in coder.encode(word) if word else [space]:
                    uses[piece] += times
            words.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(split_words(text))
                if len(words) >= MEMO:
                    cut()
        cut()
        yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.int64()), pa.array(uses.values(), pa.int64())],
                                         names=["piece", "uses"])

    counted = (docs.filter(F.col(text_column).isNotNull()).select(text_column).mapInArrow(count, "piece long, uses long")
               .groupBy("piece").agg(F.sum("uses").alias("uses")).collect())
    uses = {r["piece"]: r["uses"] for r in counted}
    total = sum(uses.values()) + 0.5 * len(pieces)
    return [(piece, math.log((uses.get(i, 0) + 0.5) / total)) for i, piece in enumerate(pieces)]


class UnigramCounter(dict):
    """Token counts by word, remembered up to a bound."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        known = {piece for piece, _ in pieces}
        self.by_bytes = all(f"<0x{b:02X}>" in known for b in range(256))
        self.single = {p for p in known if len(p) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self.count_word(word)
        if len(self) >= MEMO:
            self.clear()
        if len(word) < 64:
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        size = len(word)
        ending: list[list] = [[] for _ in range(size)]
        for end, match in self.matches.iter(word):
            ending[end].append(match)
        scores, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, found in enumerate(ending):
            best = None
            for length, score in found:
                start = end + 1 - length
                total = score + scores[start]
                if best is None or total > best:
                    best, counts[end + 1] = total, counts[start] + 1
            if word[end] not in self.single:
                total = self.unknown + scores[end]
                if best is None or total > best:
                    cost = len(word[end].encode()) if self.by_bytes else int(not unknown[end])
                    best, counts[end + 1], unknown[end + 1] = total, counts[end] + cost, True
            scores[end + 1] = best
        return counts[size]

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, [SPACE + w for w in split_words(text)]))


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], keep: list[str], text_column: str = "text") -> DataFrame:
    """The `keep` columns with n_tokens and n_bytes. The vocabulary is
    broadcast; its size does not depend on the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    counters: list[UnigramCounter] = []

    def compute(texts: list[bytes]) -> list:
        if not counters:
            counters.append(UnigramCounter(shared.value))
        return [pa.array((counters[0].count(t.decode()) for t in texts), pa.int64()), pa.array(map(len, texts), pa.int64())]

    return map_texts(docs, keep, text_column, "n_tokens long, n_bytes long", compute)
