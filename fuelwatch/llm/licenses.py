"""Licence scans by sentence recognition.

Sentences of a text are normalised and looked up among known licence
sentences; the sequence of their identifiers is then matched against an
ordered list of rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import ascii_lower, let

#: Known licence sentences by identifier, in normal form: lower case, words
#: and numbers only, one space between them.
SENTENCES = {
    "apache-named": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                 "and associated documentation files the software to deal in the software without restriction "
                 "including without limitation the rights to use copy modify merge publish distribute sublicense "
                 "and or sell copies of the software and to permit persons to whom the software is furnished to do "
                 "so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in "
                 "all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "gpl3-named": "this work is licensed under the gnu general public license version 3",
    "gpl-program": "this program is free software",
    "gpl-free": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                "published by the free software foundation either version 3 of the license or at your option any "
                "later version",
    "by-nc-named": "licensed under cc by nc 4 0",
    "by-named": "licensed under cc by 4 0",
    "by-sa-named": "licensed under cc by sa 4 0",
    "by-nc-full": "licensed under a creative commons attribution noncommercial 4 0 international license",
    "by-full": "licensed under a creative commons attribution 4 0 international license",
    "by-sa-full": "licensed under a creative commons attribution sharealike 4 0 international license",
    "cc0-named": "released under cc0 1 0",
}

#: Licence rules in the order in which they are tried: the licence and the
#: identifiers that must follow each other.
RULES = (
    ("Apache-2.0", ("apache-grant", "apache-comply", "apache-copy")),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause-or-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0", ("gpl3-named",)),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-named",)),
    ("Apache-2.0", ("apache-grant",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant",)),
    ("CC-BY-NC-4.0", ("by-nc-named",)),
    ("CC-BY-SA-4.0", ("by-sa-named",)),
    ("CC-BY-4.0", ("by-named",)),
    ("CC-BY-NC-4.0", ("by-nc-full",)),
    ("CC-BY-SA-4.0", ("by-sa-full",)),
    ("CC-BY-4.0", ("by-full",)),
    ("CC0-1.0", ("cc0-named",)),
)

#: What may stand before and after a known sentence: "this project is ...", "... see the LICENSE file for details".
LEAD_IN = r"^(?:this|the|our|all) (?:[\p{L}\p{N}]+ ){1,4}?(?:is|are) (?=licensed |released )"
POINTER = r" see (?:the )?(?:accompanying )?(?:licen[cs]e|copying)(?: [\p{L}\p{N}]+){0,6}$"

#: A sentence with one of these is about a licence, known or not.
LICENCE_WORDS = r"licen[cs]e|copyright|permission is|redistribut|free software|\bcc0?\b.{0,3}(by|1)"


def sentences(text: Column) -> Column:
    """Sentences of a text that speak of licences, in normal form.

    Sentences end at a line end, or at a full stop, colon, semicolon or mark
    before white space. A text whose licence sentences are wrapped over lines
    is covered by joining a line to the next unless it ends a sentence. The
    next one begins with a small letter or a bracket, but not with "(c)".
    """
    joined = F.regexp_replace(text, r"(?<=[\w,])[ \t]*\r?\n[ \t]*(?:(?:#|//|\*)[ \t]*)?(?=[a-z]|\((?![cC]\)))", " ")
    about = F.filter(F.split(joined, r"\n|(?<=[.:;!?])\s+"), lambda s: s.rlike(f"(?i){LICENCE_WORDS}"))
    return F.transform(about, lambda s: F.trim(F.regexp_replace(ascii_lower(s), r"[^\p{L}\p{N}]+", " ")))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  known: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """Name the licences that each text states.

    Rules are tried in order, and a matched run of sentences is used up, so a
    short rule doesn't name again what a longer one has named. Null and empty
    texts state none. `known` and `rules` are parameters of a few hundred
    entries at most. Returns one row per document, repeated rows included: the id,
    `licenses` (distinct, in rule order), `sentence_ids` (known sentences in
    text order) and `n_unknown` (sentences about licences that aren't known).
    A sentence is also known without its `LEAD_IN` and `POINTER`.
    """
    ids, texts = F.array(*map(F.lit, known)), F.array(*map(F.lit, known.values()))
    speaks = F.col("text").rlike(f"(?i){LICENCE_WORDS}")
    none = F.array().cast("array<string>")

    def identifier(sentence: Column) -> Column:
        bare = F.regexp_replace(F.regexp_replace(sentence, LEAD_IN, ""), POINTER, "")
        return F.coalesce(*(F.get(ids, (F.array_position(texts, s) - 1).cast("int")) for s in (sentence, bare)))

    recognised = let(
        F.when(speaks, sentences(F.col("text"))).otherwise(none),
        lambda found: F.transform(found, identifier),
    )
    scanned = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id", recognised.alias("found"))

    # Identifiers stand between bars; a used run leaves a gap that no rule spans.
    left = F.concat(F.lit("|"), F.array_join("found", "||", "?"), F.lit("|"))
    named = []
    for licence, run in rules:
        pattern = "".join(f"|{i}|" for i in run)
        named.append(F.when(F.contains(left, F.lit(pattern)), F.lit(licence)))
        left = F.replace(left, F.lit(pattern), F.lit("/"))
    stated = F.when(F.size("found") > 0, F.array_distinct(F.array_compact(F.array(*named)))).otherwise(none)
    return scanned.select(
        "doc_id",
        stated.alias("licenses"),
        F.array_compact("found").alias("sentence_ids"),
        F.size(F.filter("found", lambda i: i.isNull())).cast("long").alias("n_unknown"),
    )
