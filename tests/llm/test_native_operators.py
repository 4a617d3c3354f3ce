import re
from collections import Counter

from pyspark.sql import functions as F

from fuelwatch.llm import decontamination, licenses, quality_rules, url_filters
from llm.helpers import invented_texts


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_text_facts_equal_plain_counts(spark):
    texts = invented_texts(1, 60) + ["a b c a b c", "a a a a", "a b", "# $ x\n# $ x\n\n", ""]
    docs = rows_of(spark, texts).select("doc_id", quality_rules.text_facts(F.col("text")).alias("f"))
    for row in docs.select("doc_id", "f.*").collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert row[1:] == (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                           len(lines) - len(set(lines)), len(inside))


def test_rule_order_follows_rejection_per_second():
    measured = {"slow": (2.0, 0.5), "quick": (0.1, 0.5), "useless": (0.01, 0.0), "also useless": (1.0, 0.0)}
    assert quality_rules.order_rules(measured) == ["quick", "slow", "also useless", "useless"]


def test_quality_keeps_prose_and_rejects_junk(spark):
    prose = " ".join(f"word{i} and" for i in range(60))
    texts = [prose, "too short", "same " * 100, " ".join(f"w{i}### x*** y$$$" for i in range(60)), prose.upper()]
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_quality(rows_of(spark, texts)).collect()}
    assert judged == {0: (False, True), 1: (True, False), 2: (True, False), 3: (False, False), 4: (False, False)}


def test_licences_by_longest_run_of_sentences(spark):
    texts = [
        "Text.\nReleased under the MIT License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in\n"
        "compliance with the License. You may obtain a copy of the License at\n\n  http://example.org",
        "All rights reserved by a strange licence of our own.",
        "Nothing here.",
    ]
    found = {r.doc_id: (r.licenses, r.n_unknown) for r in licenses.scan_licenses(rows_of(spark, texts)).collect()}
    assert found == {0: (["MIT"], 0), 1: (["Apache-2.0"], 0), 2: ([], 1), 3: ([], 0)}


NOTICES = {
    "Apache-2.0": """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
""",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "BSD-3-Clause-or-2-Clause": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
    "GPL-3.0-or-later": """
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0.",
    "CC0-1.0": "This text is released under CC0 1.0.",
}


def test_every_licence_by_its_notice(spark):
    assert set(NOTICES) == {licence for licence, _ in licenses.RULES}
    texts = [*NOTICES.values(), "This project is licensed under the MIT License.",
             "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.",
             "This project is not licensed under the MIT License."]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(rows_of(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for name in [*NOTICES, "MIT", "MIT"]] + [[]]


def test_benchmark_words_equal_brute_force(spark):
    texts = invented_texts(2, 80)
    items = [texts[3][:300], "short one", "", None, texts[5][40:400]]
    texts += ["a SHORT, one here", "short", "(short) one short-one"]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, item in enumerate(items):
        w = words(item)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontamination.scan_benchmark(rows_of(spark, texts), benchmark).collect():
        w = words(texts[row.doc_id])
        hits = [(k, n, windows[key]) for n in {len(x) for x in windows} for k in range(len(w) - n + 1)
                if (key := tuple(w[k:k + n])) in windows]
        assert row.n_words == len(w)
        assert row.hit_words == sorted({k + j + 1 for k, n, _ in hits for j in range(n)})
        assert set(row.item_ids) == set().union(*(x for _, _, x in hits))
    clean = decontamination.drop_contaminated(rows_of(spark, texts), benchmark)
    assert clean.columns == ["doc_id", "text"] and 0 < clean.count() < len(texts)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"),
                                   ("example.com", "/de/", "block")], "host string, path string, verdict string")
    expected = {
        "https://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.example.com/de/#a?b": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(expected)
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    judged = url_filters.judge_urls(pages, rules).collect()
    assert len(judged) == len(urls) + 1
    assert all(tuple(r[1:]) == expected[urls[r.page_id]] for r in judged)
