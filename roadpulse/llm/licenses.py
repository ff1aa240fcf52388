"""Recognition of licences from the sentences that state them.

Sentences are normalised to lower-case words and looked up in a table of known
licence sentences; a licence is recognised when its sentence identifiers occur
in the order its rule gives, among the known sentences of the text. A rule that
another one continues holds only where the text does not go on that way, so the
clauses of the BSD licences tell them apart. A sentence that states a licence by its
name ("licensed under ...") gives an identifier that is a rule of its own, unless the
statement is negated. Everything is a DataFrame expression, so it runs inside
Spark's own operators.

Defined cases: an empty table gives an empty table; a null or empty text has no licences; a sentence may be wrapped
over lines; repeated statements count once; every row gives one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public licence statements: identifier and normalised sentence.
SENTENCES = {
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "apache-licensed": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-program": "this program is free software",
    "gpl3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 3 of the license or at your option any "
                  "later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                  "published by the free software foundation either version 2 of the license or at your option any "
                  "later version",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted "
                      "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following "
                       "acknowledgement",
    "bsd-endorsement": "neither the name of the holder nor the names of its contributors may be used to endorse or promote "
                       "products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "reserved": "all rights reserved",
}

# Licence and the identifiers that state it, in order.
RULES = [
    ("MIT", ["mit-released"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-licensed"]), ("Apache-2.0", ["apache-grant", "apache-compliance"]),
    ("GPL-3.0", ["gpl3-work"]), ("GPL-3.0-or-later", ["gpl-program", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl2-terms"]), ("BSD", ["bsd-permission", "bsd-source"]),
    ("BSD-2-Clause", ["bsd-permission", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-4-Clause", ["bsd-permission", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]), ("CC-BY-SA-4.0", ["cc-by-sa-4"]), ("CC-BY-4.0", ["cc-by-4"]),
    ("all-rights-reserved", ["reserved"]),
]

# The notices of the GNU licences, by family and version.
for _family, _name in (("GPL", "general"), ("LGPL", "lesser general"), ("LGPL", "library general"), ("AGPL", "affero general")):
    for _version in ("2", "2.1", "3"):
        _id = f"{_name.replace(' ', '-')}-{_version}"
        _terms = (f"you can redistribute it and or modify it under the terms of the gnu {_name} public license as published by "
                  f"the free software foundation {{}}version {_version.replace('.', ' ')} of the license")
        _full = _version if "." in _version else f"{_version}.0"
        if _terms.format("either ") + " or at your option any later version" not in SENTENCES.values():
            SENTENCES[f"{_id}-later"] = _terms.format("either ") + " or at your option any later version"
            RULES.append((f"{_family}-{_full}-or-later", [f"{_id}-later"]))
        SENTENCES[f"{_id}-only"] = _terms.format("")
        RULES.append((f"{_family}-{_full}", [f"{_id}-only"]))
SENTENCES["isc-grant"] = ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                          "granted provided that the above copyright notice and this permission notice appear in all copies")
RULES += [("ISC", ["isc-grant"]), ("MIT", ["mit-title"])]

# Licences by the names that short statements use, without "the", "license" and "version".
NAMES = {"mit": "MIT", "expat": "MIT", "isc": "ISC", "unlicense": "Unlicense", "free and unencumbered software": "Unlicense",
         "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0", "bsd": "BSD", "new bsd": "BSD-3-Clause", "simplified bsd": "BSD-2-Clause"}
NAMES |= {name: f"BSD-{n}-Clause" for n in "23" for name in (f"bsd {n} clause", f"{n} clause bsd")}
_TERMS = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
for _id, _names, _versions in (
        ("GPL", ["gnu general public", "gnu gpl", "gpl"], ["2.0", "3.0"]),
        ("LGPL", ["gnu lesser general public", "gnu library general public", "gnu lgpl", "lgpl"], ["2.0", "2.1", "3.0"]),
        ("AGPL", ["gnu affero general public", "gnu agpl", "agpl"], ["3.0"]),
        ("MPL", ["mozilla public", "mpl"], ["1.1", "2.0"]), ("Apache", ["apache software", "apache"], ["2.0"]),
        ("BSL", ["boost software", "boost"], ["1.0"]), ("EPL", ["eclipse public", "epl"], ["1.0", "2.0"]),
        *((f"CC-{x.upper().replace(' ', '-')}", [f"cc {x}", "creative commons " + " ".join(_TERMS[t] for t in x.split())], ["3.0", "4.0"]) for x in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"))):
    for _name in _names:
        NAMES[_name] = _id
        for _version in _versions:
            for _short in {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}:
                NAMES |= {f"{_name} {_short}": f"{_id}-{_version}", f"{_name} {_short} only": f"{_id}-{_version}"}
                NAMES |= {f"{_name} {_short}{later}": f"{_id}-{_version}-or-later" for later in (" or later", " or any later", " or newer")}
_NAME = "(?:" + "|".join(sorted(NAMES, key=len, reverse=True)) + ")"
# What follows a statement's verb, or a whole sentence that is only a name.
_STATEMENT = (r"(?:^| )(?:licensed|released|distributed|available|published|provided|covered|governed|subject|redistribute|modify it)"
              r"(?: [^ ]+){0,6}? (?:under|by|to)(?: (?:terms|conditions|of|and|a|an|both|either))* (" + _NAME + r"(?: .*)?)$"
              r"|^(?:this is )?(" + _NAME + r"(?: mit| released into public domain)?)$")
_NOT = r"(?:not|never|neither|nor|no longer|(?:is|are|was|were|has|have)n ?t)(?! (?:only|just|merely)\b)"
# A denied statement, and a name that is ruled out among others ("under MIT, not GPL").
_DENIED = rf"\b{_NOT}(?: (?:be|been|being|yet|itself|currently|hereby|to be))* (?:licensed|released|distributed|available|published|provided|covered|governed)\b"
_RULED_OUT = rf"\b{_NOT}(?: (?:under|by|of|any|a|an))* {_NAME}(?= |$)"
_MARKS = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+)(?:[ \t]+|$)"


def stated_names(sentence: Column) -> Column:
    """The licences that a normalised sentence states by name, as identifiers."""
    plain = F.regexp_replace(F.regexp_replace(sentence, r"\b(l?a?gpl)v?(?=\d)", "$1 "), r"\bv ?(?=\d)", "")
    plain = F.trim(F.regexp_replace(plain, r"\b(?:the|licen[cs]e|version)(?: |$)", ""))
    said = F.regexp_replace(F.concat(F.regexp_extract(plain, _STATEMENT, 1), F.regexp_extract(plain, _STATEMENT, 2)), _RULED_OUT, "")
    names = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    found = F.regexp_extract_all(said, F.lit(f"(?:^| )({_NAME})(?= |$)"), F.lit(1))
    named = F.when(sentence.rlike(r"licen[cs]e|under|unencumbered") & ~plain.rlike(_DENIED), found).otherwise(F.array().cast("array<string>"))
    return F.transform(named, lambda n: F.concat(F.lit("states:"), names[n]))


def normalised_sentences(text: Column) -> Column:
    """The sentences of a text as lower-case words and digits. A line break
    ends a sentence unless the next line goes on in lower case or the line ends
    in a word that cannot end a sentence. Comment marks at line starts are dropped."""
    text = F.regexp_replace(text, _MARKS, "")
    text = F.regexp_replace(text, r"(?i)(?:SPDX-License-Identifier|\blicen[cs]e)[ \t]*:[ \t]*(?=[^\s])", "licensed under ")
    text = F.regexp_replace(F.regexp_replace(text, r"(?i)\bv(?:er)?\.\s*(?=\d)", "version "), r"(?<=\d)\+", " or later")
    text = F.regexp_replace(F.regexp_replace(text, r";\s+(?=either\s+version)", ", "),
                            r"(?i)(?<=\b(?:the|of|under|by|gnu|general|public|version|free))[ \t\r]*\n[ \t]*(?=[^\s])", " ")
    joined = F.regexp_replace(text, r"(?<![.!?:;])[ \t\r]*\n[ \t]*(?=[a-z(])", " ")
    parts = F.split(F.lower(joined), r"[.!?:;]+\s+|\n+")
    plain = F.transform(parts, lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))
    # The holder's name differs from text to text.
    return F.transform(plain, lambda s: F.regexp_replace(s, r"^(neither the name of ).+?(?= nor the names of its contributors )", "$1the holder"))


def _rule_pattern(rule: list[str]) -> str:
    """The rule's identifiers in order among others, not continued as a longer rule
    has it before they start again."""
    more = {" ".join(longer[len(rule):][:1]) for _, longer in RULES if len(longer) > len(rule) and longer[:len(rule)] == rule}
    ends = "".join(rf"(?!(?:(?!{rule[0]} )[^ ]+ )*?{following} )" for following in sorted(more))
    return " " + " (?:[^ ]+ )*?".join(rule) + " " + ends


def find_licenses(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The `keep` columns with sentence_ids (the known licence sentences in
    text order) and licenses (sorted names of the rules that match)."""
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    # Every known sentence and statement holds one of these stems, so other texts have none.
    stated = F.coalesce(F.col(text_column).rlike("(?i)licen[cs]|redistribut|permission|rights|free software|permit|unencumbered|advertising materials"
                                            r"|under\s+(?:the\s+)?(?:mit|gnu|[la]?gpl|apache|mozilla|mpl|cc|bsd|isc|\d.clause)\b|under\s+cc0"), F.lit(False))
    sentences = F.when(stated, normalised_sentences(F.col(text_column))).otherwise(F.array().cast("array<string>"))
    ids = F.flatten(F.transform(sentences, lambda s: F.when(known[s].isNotNull(), F.array(known[s])).otherwise(stated_names(s))))
    found = docs.select(*keep, F.col(text_column)).withColumn("sentence_ids", ids)
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matches = [F.when(sequence.rlike(_rule_pattern(rule)), F.lit(name)) for name, rule in RULES]
    named = F.transform(F.filter("sentence_ids", lambda i: i.startswith("states:")), lambda i: F.substring(i, 8, 100))
    return found.select(*keep, "sentence_ids",
                        F.array_sort(F.array_union(F.array_compact(F.array(*matches)), named)).alias("licenses"))
