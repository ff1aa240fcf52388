"""Benchmark decontamination: finds runs of words that a text shares with
benchmark items.

A window is ten consecutive words of an item; an item of fewer words is one
window. The windows form a hash set that is broadcast in blocks of bounded
size, built once each; every text is scanned once per block, and each hash hit is
verified against the words themselves. One block holds a million windows, so any usual
benchmark needs a single scan; a larger one needs more scans, not more memory.

Defined cases: words are runs of ASCII letters and digits and of characters
beyond ASCII, lower-cased in A-Z; a null text has no words and hits nothing;
an item without words has no windows; repeated items count once by id; a null
item id is written as an empty string; empty tables give clean documents.
"""

from __future__ import annotations

import collections
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import WordHashes, window_hashes, written

WINDOW_WORDS = 10
BLOCK_WINDOWS = 1_000_000
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class WindowIndex:
    """The windows of some items: for each length their sorted hashes, each with
    its item and its place in the items' words, against which hits are verified.
    A bit table settles nearly every lookup. A million windows take about 40 MB."""

    def __init__(self, items: list[str], texts: list[list[bytes]]):
        self.items, self.words = items, b"".join(b" ".join(own) + b" " for own in texts)
        parts, hashes, offset = collections.defaultdict(list), WordHashes(), 0
        for item, own in enumerate(texts):
            length = min(len(own), WINDOW_WORDS)
            ends = offset + np.cumsum([len(word) + 1 for word in own])
            values = window_hashes(hashes.of(own), length)
            starts = np.concatenate([[offset], ends])[:len(values)]
            parts[length].append((values, np.full(len(values), item, np.int32), starts))
            offset = int(ends[-1])
        self.tables = {}
        for length, found in parts.items():
            values, owners, starts = (np.concatenate(column) for column in zip(*found))
            order = np.argsort(values)
            shift = np.uint64(64 - min(24, max(10, (8 * len(values)).bit_length())))
            used = np.zeros(2**(64 - int(shift)), bool)
            used[values >> shift] = True
            self.tables[length] = values[order], owners[order], starts[order], used, shift

    def mark(self, text: list[bytes], hashes: np.ndarray, hit: np.ndarray, items: set[str]) -> None:
        """Marks the words inside any occurrence of a window and adds its items."""
        for length, (values, owners, starts, used, shift) in self.tables.items():
            own = window_hashes(hashes, length)
            places = np.flatnonzero(used[own >> shift])
            ranges = (values.searchsorted(own[places], side) for side in ("left", "right"))
            for place, first, end in zip(places.tolist(), *(r.tolist() for r in ranges)):
                window = b" ".join(text[place:place + length]) + b" " if first < end else b""
                for found in range(first, end):
                    if self.words.startswith(window, starts[found]):
                        hit[place:place + length] = True
                        items.add(self.items[owners[found]])


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, limit: int) -> Iterator[WindowIndex]:
    """The benchmark's windows in blocks of at most `limit`, streamed through the
    driver one block at a time. Long items are cut so that no window is lost."""
    items, texts, held = [], [], 0
    rows = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")), text_column)
    for item, text in rows.toLocalIterator():
        own = words((text or "").encode())
        windows = len(own) - min(len(own), WINDOW_WORDS) + 1 if own else 0
        start = 0
        while start < windows:
            count = min(windows - start, limit - held)
            items.append(item)
            texts.append(own[start:start + count + min(len(own), WINDOW_WORDS) - 1])
            start, held = start + count, held + count
            if held == limit:
                yield WindowIndex(items, texts)
                items, texts, held = [], [], 0
    if items:
        yield WindowIndex(items, texts)


def _looking_up(shared: Broadcast) -> Callable[..., Column]:
    """The scan of texts for one block's windows, given what earlier blocks hit."""
    @F.pandas_udf("n_words long, n_hit long, hit binary, items array<string>")
    def look(texts: pd.Series, hits: pd.Series, known: pd.Series) -> pd.DataFrame:
        hashes, out = WordHashes(), []
        for text, before, items in zip(texts, hits, known):
            own, items = words((text or "").encode()), set(items)
            hit = (np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool) if before
                   else np.zeros(len(own), bool))
            shared.value.mark(own, hashes.of(own), hit, items)
            marked = int(hit.sum())
            out.append((len(own), marked, np.packbits(hit).tobytes() if marked else b"", sorted(items)))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "hit", "items"])

    return look


def scan(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
         item_text_column: str = "text", block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The input rows as struct `doc`, with n_words, n_hit (words inside any
    window occurrence), `hit` (one bit per word) and `items` (sorted ids). Only
    texts, and what earlier blocks found in them, go to Python."""
    state = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text"),
                        F.struct(F.lit(b"").alias("hit"), F.array().cast("array<string>").alias("items")).alias("found"))
    blocks = _blocks(benchmark, item_column, item_text_column, block_windows)
    for number, index in enumerate(itertools.chain([next(blocks, WindowIndex([], []))], blocks)):
        look = _looking_up(docs.sparkSession.sparkContext.broadcast(index))
        if number:
            state = written(state, "scanned")
        state = state.select("doc", "text", look("text", "found.hit", "found.items").alias("found"))
    return state.select("doc", "found.*")


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  **options) -> DataFrame:
    """Per document: id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the
    sorted item ids, joined by commas) and contaminated."""
    scanned = scan(docs.select(F.col(id_column), F.col(text_column)), benchmark, text_column, **options)
    return scanned.select(F.col(f"doc.{id_column}").alias(id_column), "n_words", "n_hit",
                          F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                          (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows whose text shares no window with the benchmark."""
    return scan(docs, benchmark, text_column, **options).filter("n_hit = 0").select("doc.*")
