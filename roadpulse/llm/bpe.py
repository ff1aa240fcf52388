"""Byte-pair encoding and decoding with word ends.

Each piece of a text starts as single symbols. A segment tree over the ranks
of its adjacent pairs keeps the lowest rank, leftmost on ties, at its root;
merging that pair updates its leaf and both neighbours in logarithmic time,
until no mergeable pair is left. A piece of any length costs n log n. The trees
of a batch's distinct pieces are worked side by side as array columns, and a
bounded memo per worker keeps what recurs.

The vocabulary file decides everything else: strings of added tokens are found
first; the rest is brought to composed form, lower-cased and split into
letters, single digits and other signs, and white space is dropped.

Defined cases: a null or blank text has no tokens and decodes to an empty
text; the decoded text joins the tokens by spaces, as the vocabulary names no
decoder; every row gives one row, repeated or not.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from roadpulse.llm.texts import map_texts, strings

MEMO = 200_000
CELLS = 1 << 18
TEXTS_AT_ONCE = 500
NO_PAIR = 1 << 40
WORD_END = "</w>"

# Letters and digits that Unicode has gained since the character tables of the tokenizers library, which takes them for
# other signs.
YOUNGER = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
# Capitals whose small letters Python may not know yet, and the final sigma, which the library never writes.
SMALL = {0x3A3: 0x3C3, 0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
         0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it is
    printable Latin-1, else the next free one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairTrees:
    """Segment trees over the pair ranks of many pieces side by side, one per
    column. A node holds rank * width + place, so the smaller of two nodes is
    the lower rank and, at equal rank, the pair further left."""

    def __init__(self, ranks: np.ndarray):
        self.width, count = ranks.shape
        self.nodes = np.empty((2 * self.width, count), np.int64)
        self.nodes[self.width:] = ranks * self.width + np.arange(self.width)[:, None]
        level = self.width
        while level > 1:
            np.minimum(self.nodes[level:2 * level:2], self.nodes[level + 1:2 * level:2],
                       out=self.nodes[level // 2:level])
            level //= 2

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The columns that still have a mergeable pair, with its rank and place."""
        columns = np.flatnonzero(self.nodes[1] < NO_PAIR * self.width)
        return columns, *np.divmod(self.nodes[1, columns], self.width)

    def update(self, places: np.ndarray, columns: np.ndarray, ranks: np.ndarray) -> None:
        node = places + self.width
        self.nodes[node, columns] = ranks * self.width + places
        for _ in range(self.width.bit_length() - 1):
            self.nodes[node >> 1, columns] = np.minimum(self.nodes[node, columns], self.nodes[node ^ 1, columns])
            node >>= 1


class WordPairEncoder:
    """Encodes and decodes texts with one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([(self.ids[a] << 32) + self.ids[b] for a, b in merges])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]
        self.merged = np.array([self.ids[a + b] for a, b in merges])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t + " " for t, i in {**self.ids, **self.added}.items()}
        self.byte_ids = np.array([self.ids[c] for c in _byte_letters()])
        self.end_ids = np.array([self.ids[c + WORD_END] for c in _byte_letters()])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(pattern).findall
        younger = "".join("-".join(f"\\U{int(end, 16):08X}" for end in part.split("-")) for part in YOUNGER)
        self.has_younger = regex.compile(f"[{younger}]").search
        # The same pieces where younger letters and digits count as other signs.
        self.rare_pieces = regex.compile(regex.sub(r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{younger}]]", pattern), regex.V1).findall
        self.specials = regex.compile("(" + ("|".join(map(regex.escape, self.added)) or "(?!)") + ")")
        self.memo: dict[str, tuple[bytes, str]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or NO_PAIR."""
        pairs = (left << 32) + right
        place = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[place] == pairs, self.pair_ranks[place], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of pieces of similar length, merged side by side."""
        width, count = 1 << (max(map(len, pieces)) - 1).bit_length(), len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        ids = np.full((width + 1, count), -1)  # the last row stands for what lies beyond either end
        inside = np.arange(width)[:, None] < lengths
        ids[:-1].T[inside.T] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids[lengths - 1, np.arange(count)] = self.end_ids[[p[-1] for p in pieces]]
        after = np.repeat(np.arange(1, width + 1)[:, None], count, 1)
        before = after - 2
        trees = PairTrees(self.ranks(ids[:-1], ids[1:]))
        while True:
            columns, rank, place = trees.best()
            if not len(columns):
                break
            gone = after[place, columns]
            follows = after[gone, columns]
            ids[place, columns], ids[gone, columns], after[place, columns] = self.merged[rank], -1, follows
            more = follows < width
            before[follows[more], columns[more]] = place[more]
            trees.update(gone, columns, np.full(len(gone), NO_PAIR))
            trees.update(place, columns, self.ranks(ids[place, columns], ids[follows, columns]))
            first = before[place, columns]
            old = first >= 0
            trees.update(first[old], columns[old], self.ranks(ids[first[old], columns[old]], ids[place[old], columns[old]]))
        left = ids[:-1].T >= 0
        return np.split(ids[:-1].T[left], left.sum(1).cumsum()[:-1])

    def split(self, run: str) -> list[str]:
        """The pieces and added tokens of a stretch of text."""
        out: list[str] = []
        for part in self.specials.split(run):
            if part in self.added:
                out.append(part)
            elif part.isascii():
                out += self.pieces(part.lower())
            else:
                small = unicodedata.normalize("NFC", part).translate(SMALL).lower()
                out += (self.rare_pieces if self.has_younger(small) else self.pieces)(small)
        return out

    def learn(self, runs: set[str]) -> dict[str, tuple[bytes, str]]:
        """Packed ids and decoded text of stretches not met before."""
        split = {run: self.split(run) for run in runs}
        by_width: dict[int, list[str]] = {}
        known = {content: np.array([i]) for content, i in self.added.items()}
        for piece in {p for pieces in split.values() for p in pieces} - known.keys():
            by_width.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for width, pieces in by_width.items():
            step = max(1, CELLS >> width)
            for start in range(0, len(pieces), step):
                some = pieces[start:start + step]
                known.update(zip(some, self.merge([p.encode() for p in some])))
        words = {p: (ids.astype("<u4").tobytes(), "".join([self.tokens[i] for i in ids.tolist()]))
                 for p, ids in known.items()}
        return {run: (b"".join([words[p][0] for p in pieces]), "".join([words[p][1] for p in pieces]))
                for run, pieces in split.items()}

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Per text, all ids as little-endian 32-bit integers and the decoded text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        fresh = {run for runs in split for run in runs} - self.memo.keys()
        if len(self.memo) + len(fresh) > MEMO:
            fresh = {run for runs in split for run in runs}
            self.memo = {}
        self.memo.update(self.learn(fresh))
        memo, out = self.memo, []
        for runs in split:
            made = [memo[run] for run in runs]
            out.append((b"".join([m[0] for m in made]), "".join([m[1] for m in made])[:-1]))
        return out


_ENCODERS: dict[str, WordPairEncoder] = {}


def encoder(vocabulary: str) -> WordPairEncoder:
    """The worker's encoder for a vocabulary, kept between tasks with its memo."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordPairEncoder(vocabulary)
    return _ENCODERS[key]


def encode_and_decode(docs: DataFrame, vocabulary_path: str, keep: list[str], text_column: str = "text") -> DataFrame:
    """The `keep` columns with n_tokens, token_ids (packed little-endian
    32-bit integers) and decoded_text. The driver reads the vocabulary file
    and broadcasts its text, a few megabytes whatever the input."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: list[bytes]) -> list:
        own = encoder(shared.value)
        made = [x for start in range(0, len(texts), TEXTS_AT_ONCE)
                for x in own.encode([t.decode() for t in texts[start:start + TEXTS_AT_ONCE]])]
        return [pa.array((len(ids) // 4 for ids, _ in made), pa.int64()), pa.array((ids for ids, _ in made), pa.binary()),
                strings(text for _, text in made)]

    return map_texts(docs, keep, text_column, "n_tokens long, token_ids binary, decoded_text string", compute)
