"""Web archives, periodic runs and vocabularies against plain versions, on invented rows."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from fuelwatch.llm import periodic_runs, source_divergence, warc
from llm.helpers import odd_documents


@pytest.mark.parametrize("range_bytes", [64 << 20, 700])
def test_pages_survive_an_archive_in_ranges_of_any_size(spark, tmp_path, range_bytes):
    draw = random.Random(7)
    noise = "".join(chr(draw.randrange(32, 0x3000)) for _ in range(30_000))
    pages = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nx: y", "<p>same</p>"), (3, None, None), (4, "http://d/", ""),
             (5, "http://e/", noise), (6, "http://f/", "<p>WARC/1.1\r\n\r\n</p>"), (7, "http://g/", "<p>same</p>"),
             *((i, f"http://h/{i}", noise[i * 100:i * 100 + i]) for i in range(10, 200))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(frame.repartition(3), str(tmp_path / "archive"))
    records = warc.read_archive(spark, str(tmp_path / "archive"), range_bytes=range_bytes).collect()
    assert len(records) == len(pages)
    found = {int(r.record_id.rpartition(":")[2]): r for r in records}
    for page_id, url, html in pages:
        payload, record = (html or "").encode(), found[page_id]
        latest = max(i for i, _, other in pages if (other or "") == (html or ""))
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == latest:
            assert (record.record_type, record.payload, record.refers_to) == ("response", payload, None)
        else:
            assert (record.record_type, record.payload, record.refers_to) == ("revisit", None, f"urn:page:{latest}")
    assert found[2].url == "http://b/%0D%0Ax:%20y"


def test_small_payloads_are_never_revisits(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archive(frame, str(tmp_path), least_bytes=3)
    kinds = {r.record_id[-1]: r.record_type for r in warc.read_archive(spark, str(tmp_path), payload=False).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_a_damaged_archive_is_no_silent_loss(spark, tmp_path):
    frame = spark.createDataFrame([(i, "u", f"page {i}" * 50) for i in range(9)], "page_id long, url string, html string")
    warc.write_archive(frame.coalesce(1), str(tmp_path))
    [file] = tmp_path.glob("*.warc.gz")
    data = bytearray(file.read_bytes())
    data[len(data) // 2] ^= 0xFF
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "copy.warc.gz").write_bytes(data)
    with pytest.raises(Exception, match="damaged at byte"):
        warc.read_archive(spark, str(tmp_path / "broken")).collect()


def plain_runs(words, least):
    """All runs by comparing every place with the one a period later."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                periods.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in periods.items())


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(draw.randrange(1, 8)):
            size, kinds = draw.choice([0, 1, 11, 12, 13, 40, draw.randrange(300)]), draw.choice([1, 2, 3, 50])
            words = [b"%d" % draw.randrange(kinds) for _ in range(size)]
            if size > 5 and draw.random() < 0.6:
                a = draw.randrange(size)
                period = draw.randrange(1, (size - a) // 2 + 2)
                words = [words[i] if i < a else words[a + (i - a) % period] for i in range(size)]
            texts.append(words)
        for words, runs in zip(texts, periodic_runs.word_runs(texts)):
            assert [(start, period, length) for start, length, period in runs.tolist()] == plain_runs(words, 12)


def test_repetitions_collapse_to_one_period(spark):
    loop = "so it goes on and "
    docs = spark.createDataFrame([(1, f"first {loop * 5}last"), (2, None), (3, "a  b\nc"), (4, "x " * 20)], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 25, 5)]
    assert [found[i].collapsed for i in (1, 2, 3, 4)] == ["first so it goes on and last", "", "a b c", "x"]
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(docs).collect()}
    assert (summary[1].start, summary[1].length, summary[1].period, summary[1].exponent_milli) == (1, 25, 5, 5000)
    assert (summary[2].n_runs, summary[2].start, summary[2].exponent_milli) == (0, None, None)
    assert summary[2].runs_sha256 == summary[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def plain_audit(rows, least=3, top=200):
    """The audit in exact whole numbers, one language and term at a time."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", small)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = []
    for (lang, source), own in counts.items():
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        mine, whole = shares(own), shares(sum((c for key, c in counts.items() if key[0] == lang), Counter()))
        pair = [(-sum((mine[t] - q) ** 2 // q for t, q in shares(count).items()), other.encode())
                for (of, other), count in counts.items() if of == lang and other != source]
        term = [(-((mine[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if own[t] and mine[t] > whole[t]]
        for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
            found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_source_audit_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 20)
    draw = random.Random(3)
    words = ["a", "ab", "abc", "abcd", "abcdefgh", "abcdefgi", "Abcdefghijklmnop", "abcdefghijklmnoq", "éa", "é", "日本",
             "x" * 40, "x" * 41, *(chr(97 + i) * 3 for i in range(20))]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", None, "s3"]),
             " ".join(draw.choice(words) for _ in range(draw.randrange(12))) or None) for _ in range(80)]
    rows += [("lonely", "a", "q"), ("lonely", "b", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence.audit_sources(docs).collect())) == plain_audit(rows)
    assert sorted(map(tuple, source_divergence.audit_sources(docs, top=2).collect())) == plain_audit(rows, top=2)


def test_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    nothing = docs.where("doc_id > 99")
    assert periodic_runs.find_runs(docs).count() == 10 and periodic_runs.find_runs(nothing).count() == 0
    assert set(docs.columns) < set(periodic_runs.find_runs(docs.withColumn("RUNS", docs["chunk"])).columns)
    audit = lambda frame: source_divergence.audit_sources(frame, lang="row_key", source="kept", least_docs=1)
    assert {r.part for r in audit(docs).collect()} == set() and audit(nothing).collect() == []
    warc.write_archive(docs, str(tmp_path / "odd"), "doc_id", "row_key", "text")
    records = warc.read_archive(spark, str(tmp_path / "odd")).collect()
    # A row that repeats the greatest id of its text is stored whole again.
    assert Counter(r.record_type for r in records) == {"response": 7, "revisit": 3}
    warc.write_archive(nothing, str(tmp_path / "none"), "doc_id", "row_key", "text")
    assert warc.read_archive(spark, str(tmp_path / "none")).collect() == []
