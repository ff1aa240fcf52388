"""The text operators against plain versions of what they compute, on small
rows built here. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import (bpe, decontamination, exact_dedup, jaccard_join, language, licenses, passages, sharding,
                           token_counts, toxicity)
from roadpulse.llm.texts import WordHashes

ODD = [None, "", " \n\t ", "one", "one", "One  two\nthree", "One two three", "x" * 200_000, "été à la plage, 漢字 🙂"]

LETTERS = str.maketrans("0123456789", "abcdefghij")


def _docs(spark, texts, start=0):
    rows = [(start + i, t, "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string, n_words int").repartition(3)


def _words(seed, count, vocabulary=4000):
    pick = random.Random(seed)
    return ["w" + str(pick.randrange(vocabulary)).translate(LETTERS) for _ in range(count)]


def _edited(words, edits, seed):
    pick, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = f"e{pick.randrange(10**6)}"
    return " ".join(out)


def test_exact_copies(spark):
    texts = ODD + [" ".join(_words(1, 5000))] * 3
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (ids[0], len(ids), i == ids[0])
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    docs = _docs(spark, texts)
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(ids[0] for ids in groups.values())


def test_shards_are_even_and_computable(spark):
    docs = _docs(spark, ["t"] * 97 + [None])
    rows = sharding.shard_rows(docs, 10, key=3).collect()
    assert len(rows) == 98 and {r["size"] for r in rows} == {16, 17}
    by_shard = collections.defaultdict(dict)
    for r in rows:
        by_shard[r["shard"]][r["slot"]] = r["doc_id"]
    for shard, slots in by_shard.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (9, 10)
        # Row numbers follow the ids here, so a shard's rows can be named without the table.
        assert [slots[s] for s in sorted(slots)] == sharding.rows_of_shard(shard, 10, 98, key=3).tolist()
    for count in (1, 2, 5, 1000):
        assert sorted(sharding.permute(np.arange(count), count, 7).tolist()) == list(range(count))


@pytest.mark.parametrize("block", [7, 10**6])
def test_benchmark_windows(spark, block):
    item, short = _words(2, 30), ["tiny", "item"]
    texts = ODD + [" ".join(_words(3, 50) + item[5:25] + _words(4, 50)), "a Tiny, item!", " ".join(item[:9]), " ".join(item)]
    bench = spark.createDataFrame([("b", " ".join(item)), ("a", " ".join(short)), ("c", None), ("d", "...")], "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in
           decontamination.contamination(_docs(spark, texts), bench, block_windows=block).collect()}
    n = len(ODD)
    assert got[n] == (120, 20, 1) and got[n + 1] == (3, 2, 1) and got[n + 2] == (9, 0, 0) and got[n + 3] == (30, 30, 1)
    assert all(got[i][1] == 0 for i in range(n)) and got[0][0] == 0
    clean = decontamination.drop_contaminated(_docs(spark, texts), bench, block_windows=block)
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(n), n + 2]


def test_byte_pairs_match_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, pick = Tokenizer.from_file(path), random.Random(5)
    signs = "aAbBéΣσİß '’.!$12\t\n\r\x1c\x85  ́漢🙂<|endoftext|>"
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["ab" * 2000, "x<|endoftext|>Y's I'LL"]
    texts += ["".join(pick.choice(signs) for _ in range(pick.randrange(60))) for _ in range(300)]
    for r in bpe.encode_and_decode(_docs(spark, texts), path, ["doc_id"]).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded_text"] == library.decode(ids, skip_special_tokens=False)


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    few = [(p, -0.1 * i) for i, p in enumerate(["<unk>", "a", "b", "ab", "▁", "▁a", "on", "e", "one"])]
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["  a  b ", "abab one\nab", "the thing ▁ there"]
    for vocabulary, by_bytes in ((pieces, True), (few, False)):
        library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=by_bytes))
        library.pre_tokenizer = pre_tokenizers.Metaspace()
        for r in token_counts.count_tokens(_docs(spark, texts), vocabulary, ["doc_id"]).collect():
            assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids)


def test_learned_pieces_keep_common_words_whole(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["the committee agreed with the other committee", "another  committee\nmet during the afternoon", None, ""]
    docs = _docs(spark, texts)
    for r in token_counts.count_tokens(docs, token_counts.learn_pieces(docs, path), ["doc_id"]).collect():
        assert r["n_tokens"] == len(library.encode(texts[r["doc_id"]] or ""))


@pytest.mark.parametrize("region_sets", [8, 3000])
def test_similar_groups_match_all_pairs(spark, region_sets):
    base = _words(6, 80)
    texts = [t for t in ODD if t is None or len(t) < 1000]
    texts += [_edited(base, i % 4, i) for i in range(60)] + [" ".join(_words(100 + i, 80)) for i in range(20)]
    hashes = WordHashes()
    sets = [set(jaccard_join.shingles((t or "").encode(), hashes).tolist()) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = jaccard_join.similar_groups(_docs(spark, texts), region_sets=region_sets).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_licences_follow_ordered_rules(spark):
    texts = [None, "", "Some words.\nReleased under the MIT License.", "This program is free software: you can redistribute it "
             "and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software "
             "Foundation, either version 3 of the License, or\n(at your option) any later version.",
             "You may not use this file except in compliance with the License.", "Licensed under CC BY-NC 4.0. All rights reserved."]
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(_docs(spark, texts), ["doc_id"]).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["GPL-3.0-or-later"], 4: [], 5: ["CC-BY-NC-4.0", "all-rights-reserved"]}
    stems = re.compile("licen[cs]|redistribut|permission|rights|free software|permit|advertising materials")
    assert all(stems.search(s) for s in licenses.SENTENCES.values())


def test_denied_licences_and_bsd_clauses(spark):
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and\n"
             "   the following disclaimer.\n")
    binary = ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
              "disclaimer in the documentation and/or other materials provided with the distribution.\n")
    name = ("3. Neither the name of Example Works, Ltd nor the names of its contributors may be used to endorse or promote products derived "
            "from this software without specific prior written permission.\n")
    cases = {
        "This code is not licensed under the MIT license.": [], "It isn't released under the GPL v3.": [], None: [], "": [],
        "Licensed under MIT, not GPL.": ["MIT"], "This is not only licensed under the MIT license.": ["MIT"],
        start: ["BSD"], start + binary: ["BSD-2-Clause"], start + binary + name: ["BSD-3-Clause"],
        start + binary + name + "\n" + start + binary: ["BSD-2-Clause", "BSD-3-Clause"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license": ["CC-BY-NC-SA-4.0"]}
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(_docs(spark, list(cases)), ["doc_id"]).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert licenses.find_licenses(_docs(spark, ["MIT License"]).limit(0), ["doc_id"]).count() == 0


def test_usual_short_forms_of_licences(spark):
    cases = {
        "This project is licensed under the MIT License.": ["MIT"], "MIT License\n\nCopyright": ["MIT"],
        "Released under the GNU General Public License, version 2.": ["GPL-2.0"], "Licensed under GPLv3+": ["GPL-3.0-or-later"],
        "# SPDX-License-Identifier: MPL-2.0\nimport os": ["MPL-2.0"], "Dual licensed under MIT and Apache-2.0": ["Apache-2.0", "MIT"],
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.":
        ["LGPL-2.1-or-later"], " * Licensed under the\n * ISC license": ["ISC"], "Available under CC0 1.0": ["CC0-1.0"],
        "// This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "The report was released by MIT under new rules.": [], "It stood under the apache flag.": []}
    got = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(_docs(spark, list(cases)), ["doc_id"]).collect()}
    assert got == dict(enumerate(cases.values()))


def test_language_evidence_is_fused(spark):
    english = ["the cat and the dog of the house", "this is the way that they went there", "with the others and then"]
    german = ["der hund und die katze in dem haus", "das ist der weg den sie gingen", "mit den anderen und dann"]
    labelled = spark.createDataFrame([(t, "en") for t in english] + [(t, "de") for t in german] + [(None, "de"), ("x", None)],
                                     "text string, lang string")
    model = language.learn_trigrams(labelled)
    rows = [(0, "the dog went there", "a.com", "en"), (1, "die katze und der hund", "b.de", None), (2, "12 34", "b.de", "de"),
            (3, None, None, None), (4, "zz", "b.de", "de")] + [(i, german[i % 3], "b.de", "de") for i in range(5, 25)]
    docs = spark.createDataFrame(rows, "id long, text string, host string, language string")
    got = {r["id"]: (r["language"], r["confidence"]) for r in
           language.identify(docs, model, host="host", declared="language").select("doc.id", "language", "confidence").collect()}
    assert got[0][0] == "en" and got[1][0] == "de" and got[2] == (None, 0.0) and got[3] == (None, 0.0)
    assert got[4][0] == "de"  # decided by host and markup


def test_toxic_clauses(spark):
    insults, pick = ["grunk", "blarg"], random.Random(8)
    texts = [" ".join(_words(i, 30, 300)) for i in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [f"{t}. you {pick.choice(insults)} {t[:9]}" if bad else t for t, bad in zip(texts, toxic)]
    rows = spark.createDataFrame([(t, int(b)) for t, b in list(zip(texts, toxic))[:300]] + [(None, 1), ("x", None)], "text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(_docs(spark, texts[300:] + [None, ""]), toxicity.train(rows), ["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == bad for i, bad in enumerate(toxic[300:])) and scores[100] == scores[101] < 0.5
    none = toxicity.score(_docs(spark, ["a"]), toxicity.train(rows.limit(0)), ["doc_id"]).first()
    assert none["score"] < 1e-9


def test_only_whole_words_are_abusive_and_negations_are_heard(spark):
    # The abusive words are made up for the test.
    texts = [" ".join(_words(i, 30, 300)) for i in range(600)]
    for i in range(0, 600, 4):
        texts[i] = f"{texts[i]}. you are grunk {texts[i][:9]}"
    for i in range(1, 600, 12):
        texts[i] = f"{texts[i]}. you are not grunk {texts[i][:9]}"
    rows = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts)], "text string, toxic int")
    cases = ["You are grunk!", "You grunk.", "Grunkos, how are you?", "You aren't grunk.", "You aren’t grunk.", "You are not grunk."]
    got = {r["doc_id"]: r["score"] for r in toxicity.score(_docs(spark, cases), toxicity.train(rows), ["doc_id"]).collect()}
    assert [got[i] >= 0.5 for i in range(len(cases))] == [True, True, False, False, False, False]
    assert got[3] == got[4] == got[5]


def test_threats_of_ordinary_words(spark):
    # All threats are made up for the test; the training texts hold single abusive words only.
    texts = [" ".join(_words(i, 30, 300)) for i in range(300)]
    rows = spark.createDataFrame([(f"{t}. you grunk {t[:9]}" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(texts)],
                                 "text string, toxic int")
    threats = ["I will find you and hurt you.", "We're going to beat you", "Ich werde dich finden und verletzen", "je vais te frapper",
               "te voy a golpear", "Voy a golpearte"]
    harmless = ["I will find you.", "I will not hurt you.", "They hurt you and I will help", "You will find the harm", "I hurt. You will see"]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(_docs(spark, threats + harmless), toxicity.train(rows), ["doc_id"]).collect()}
    assert [scores[i] >= 0.5 for i in range(len(scores))] == [True] * len(threats) + [False] * len(harmless)


def test_later_copies_of_a_passage_go(spark):
    passage = " ".join(" ".join(_words(20 + i, 12)) + "." for i in range(5))
    own = [" ".join(_words(40 + i, 15)) + "." for i in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", own[4], f"{own[4]} {own[5]}", None, ""]
    cut = passages.remove_repeated_passages(_docs(spark, texts))
    got = {r["doc_id"]: (r["n_removed"], r["remaining_text"]) for r in cut.select("doc.doc_id", "n_removed", "remaining_text").collect()}
    assert got[1] == (5, f"{own[2]} {own[3]}")
    assert all(got[i] == (0, texts[i]) for i in (0, 2, 3, 4, 5))


@pytest.mark.parametrize("lengths", [(19, 12, 11), (11, 12, 19), (3, 30, 2, 2), (24, 1, 1, 24, 5)])
def test_passages_of_uneven_sentences_go_whole(spark, lengths):
    passage = " ".join(" ".join(_words(80 + i, n)) + "." for i, n in enumerate(lengths))
    own = [" ".join(_words(90 + i, 15)) + "." for i in range(4)]
    cut = passages.remove_repeated_passages(_docs(spark, [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}"]))
    left = {r["doc_id"]: r["remaining_text"] for r in cut.select("doc.doc_id", "remaining_text").collect()}
    assert left == {0: f"{own[0]} {passage} {own[1]}", 1: f"{own[2]} {own[3]}"}


@pytest.mark.parametrize("first, stop", [("一", "。"), ("ก", " ")])
def test_passages_in_scripts_without_spaces_go(spark, first, stop):
    pick = random.Random(9)
    parts = ["".join(chr(ord(first) + pick.randrange(40)) for _ in range(30)) + stop for _ in range(12)]
    passage = "".join(parts[:8])
    texts = [parts[8] + passage + parts[9], parts[10] + passage + parts[11]]
    cut = passages.remove_repeated_passages(_docs(spark, texts))
    left = {r["doc_id"]: r["remaining_text"] for r in cut.select("doc.doc_id", "remaining_text").collect()}
    assert left[0] == texts[0]
    if stop == "。":
        assert left[1] == parts[10] + parts[11]
    else:  # without full stops the cuts lie near the passage's ends
        assert left[1].startswith(parts[10][:15]) and left[1].endswith(parts[11][-15:]) and len(left[1]) < 62 + 60


def test_passages_without_sentence_ends_are_found(spark):
    passage = _words(60, 70)
    texts = [" ".join(_words(61 + i, 45) + passage + _words(71 + i, 45)) for i in range(3)]
    cut = passages.remove_repeated_passages(_docs(spark, texts))
    left = {r["doc_id"]: r["remaining_text"].split() for r in cut.select("doc.doc_id", "remaining_text").collect()}
    assert left[0] == texts[0].split()
    for i in (1, 2):
        own = texts[i].split()
        assert left[i][:45] == own[:45] and left[i][-45:] == own[-45:] and len(left[i]) <= 90 + 25
    for text in texts + [" " * 500, "a " * 500 + "\n\n" + "\t b" * 50]:
        assert b"".join(passages.sentences(text.encode())) == text.encode()


def test_pipeline_stages_pass_on_the_columns(spark, tmp_path):
    docs = _docs(spark, [t for t in ODD if t is None or len(t) < 1000]).withColumn("lang", F.lit("en")).withColumn("source", F.lit(None).cast("string"))
    spark.createDataFrame([("b", "one")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for empty in (False, True):
        kept = docs.limit(0) if empty else docs
        for name, stage in corpus_pipeline.STAGES:
            before, kept = kept.columns, corpus_pipeline.written(stage(spark, kept, str(tmp_path)), "test")
            assert name == "tokens" or kept.columns == before
        assert kept.count() == (0 if empty else 1)


def test_documents_without_language_labels_stay(spark):
    docs = _docs(spark, ["some words", "漢字", "12 34", "", None]).withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("a"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_every_character_is_encoded_as_by_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as file:
        own = bpe.WordPairEncoder(file.read())
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(letters), 50_000):
        texts = [f"a{c}b {c}{c} 1{c}!" for c in letters[start:start + 50_000]]
        for text, theirs, (ids, _) in zip(texts, library.encode_batch(texts, add_special_tokens=False), own.encode(texts)):
            assert np.array(theirs.ids, "<u4").tobytes() == ids, ascii(text)
