"""Language identification by fusing several kinds of evidence.

For each language the logarithms add up of: the text's likelihood under byte
trigrams learned from labelled texts; the chance that a text in this language
declares the language tag that its markup declares; and a prior for the host.
The host's prior is smoothed by that of its address suffix, and the suffix's
by the whole table. Priors and declaration chances are sums of the texts' own
probabilities, computed by grouped aggregation over all rows; a row's own share
is taken out of its host's prior.

Defined cases: a text without letters has no language (null) and confidence
0; a null host, suffix or declaration is no evidence; likelihoods are ties only
for texts without letters; every row gives one row; an empty table gives an
empty result; only a bounded sample of labelled rows trains the trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.texts import from_texts, strings, written

TRAINING_ROWS = 20_000
GRAMS = 1 << 16
SMOOTHING = 20.0
# Neighbouring trigrams share letters; this tempers the sum of their evidence.
TEMPER = 0.2
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def grams(text: bytes) -> np.ndarray:
    """The table places of a text's letter trigrams; word ends count as a letter."""
    letters = np.frombuffer(b" " + b" ".join(text.translate(_LOWER).split()) + b" ", np.uint8).astype(np.int64)
    return (letters[:-2] * 65_599 + letters[1:-1] * 257 + letters[2:]) % GRAMS if len(letters) > 2 else letters[:0]


def learn_trigrams(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                   rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """The languages and the log-likelihood of each trigram in each, from at
    most about `rows` labelled rows, drawn by a hash of the text. What reaches
    the driver is one number per language and trigram."""
    known = labelled.filter(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.filter(F.pmod(F.xxhash64(text_column), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(language, np.zeros(GRAMS, np.int64))
                own += np.bincount(grams(text.encode()), minlength=GRAMS)
        for language, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([strings([language] * len(used)), pa.array(used), pa.array(own[used])],
                                             names=["language", "gram", "uses"])

    counted = (drawn.select(F.col(language_column).cast("string"), F.col(text_column))
               .mapInArrow(count, "language string, gram long, uses long")
               .groupBy("language", "gram").agg(F.sum("uses").alias("uses")).toPandas())
    languages = sorted(counted["language"].unique())
    table = np.full((GRAMS, max(len(languages), 1)), 0.5)
    for place, language in enumerate(languages):
        own = counted[counted["language"] == language]
        table[own["gram"].to_numpy(), place] += own["uses"].to_numpy()
    return languages, np.log(table / table.sum(0)).astype(np.float32)


def _smoothed(sums: list[Column], rows: Column, parent: list[Column]) -> list[Column]:
    return [(s + SMOOTHING * p) / (rows + SMOOTHING) for s, p in zip(sums, parent)]


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", host: str | None = None,
             suffix: str | None = None, declared: str | None = None) -> DataFrame:
    """The input rows as struct `doc` with `language` and `confidence`, its
    probability. `host`, `suffix` and `declared` name columns, where there are any."""
    languages, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    places = range(len(languages))
    none = F.lit(None).cast("string")
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("__text"),
                       *[(F.col(c).cast("string") if c else none).alias(n)
                         for c, n in ((host, "__host"), (suffix, "__suffix"), (declared, "__declared"))])

    def compute(texts: list[bytes]) -> list:
        out, all_grams = [], shared.value
        for t in texts:
            own = grams(t)
            if len(own):
                total = TEMPER * all_grams[own].sum(0, dtype=np.float64)
                out.append((total - np.logaddexp.reduce(total)).tolist())
            else:
                out.append(None)
        return [pa.array(out, pa.list_(pa.float64()))]

    scored = rows.withColumn("__log", from_texts("__text", "likelihoods array<double>", compute)["likelihoods"]).drop("__text")
    if not languages:
        return scored.select("doc", none.alias("language"), F.lit(0.0).alias("confidence"))
    if not (host or suffix or declared):
        return _decided(scored, languages, [F.col("__log")[i] for i in places])
    scored = written(scored, "languages")
    own = [F.exp(F.col("__log")[i]) for i in places]
    sums = [F.sum(p).alias(f"s{i}") for i, p in enumerate(own)]
    usable = scored.filter("__log is not null")
    total = usable.agg(F.count("*"), *sums).first()
    base = [F.lit((total[i + 1] or 0.0) + 1.0) / F.lit(float(total[0] + len(languages))) for i in places]
    level = [F.col(f"s{i}") for i in places]
    declared_by = usable.groupBy("__declared").agg(*sums)
    suffixes = usable.groupBy("__suffix").agg(F.count("*").alias("n"), *sums)
    suffixes = suffixes.select("__suffix", *[p.alias(f"p{i}") for i, p in enumerate(_smoothed(level, F.col("n"), base))])
    hosts = usable.groupBy("__host", "__suffix").agg(F.count("*").alias("n_host"), *[F.sum(p).alias(f"h{i}") for i, p in enumerate(own)])
    # One row per host, suffix or declared tag: written so that the joins below can be split at a hot host.
    hosts = written(hosts.join(suffixes, hosts["__suffix"].eqNullSafe(suffixes["__suffix"]), "left").drop(suffixes["__suffix"]), "hosts")
    tags = written(declared_by, "tags")
    on_host = scored["__host"].eqNullSafe(hosts["__host"]) & scored["__suffix"].eqNullSafe(hosts["__suffix"])
    joined = scored.join(hosts, on_host, "left").join(tags, scored["__declared"] == tags["__declared"], "left")
    prior = _smoothed([F.greatest(F.col(f"h{i}") - p, F.lit(0.0)) if host else F.lit(0.0) for i, p in enumerate(own)],
                      F.col("n_host") - 1 if host else F.lit(0.0), [F.col(f"p{i}") for i in places])
    says = [F.coalesce(F.log((F.col(f"s{i}") + 1) / F.lit((total[i + 1] or 0.0) + 100.0)), F.lit(0.0)) for i in places]
    return _decided(joined, languages, [F.col("__log")[i] + F.log(prior[i]) + says[i] for i in places])


def _decided(rows: DataFrame, languages: list[str], scores: list[Column]) -> DataFrame:
    """The most probable language, the first by name on ties, and its probability."""
    rows = rows.withColumn("__score", F.array(*scores))
    best = F.array_max("__score")
    total = F.aggregate("__score", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    names = F.array(*[F.lit(x) for x in languages])
    known = F.col("__log").isNotNull()
    return rows.select("doc", F.when(known, F.element_at(names, F.array_position("__score", best).cast("int"))).alias("language"),
                       F.when(known, 1 / total).otherwise(0.0).alias("confidence"))


def page_columns(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The pages with the evidence that their address and markup hold: host,
    address suffix, declared language and visible text. Columns that already have
    these names are replaced."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    tag = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    return pages.withColumns({"page_host": F.nullif(host, F.lit("")),
                              "page_suffix": F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")),
                              "page_declared": F.nullif(tag, F.lit("")), "page_text": visible})
