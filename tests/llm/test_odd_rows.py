"""Every operator on nulls, empty and very long texts, repeated rows, clashing names and empty tables."""

import pytest

from fuelwatch.llm import (byte_bpe, compression_quality, decontamination, html_text, licenses, quality_rules, simhash,
                           suffix_dedup, token_files, url_filters)
from llm.helpers import odd_documents


def token_rows(docs, folder):
    token_files.write_token_files(docs, f"{folder}/ids")
    return token_files.token_positions(token_files.read_token_files(docs.sparkSession, f"{folder}/ids"))


def benchmark(docs):
    return docs.sparkSession.createDataFrame([(1, "one two three"), (2, None), (None, "word1 word2")],
                                             "item_id long, text string")


def rules(docs):
    return docs.sparkSession.createDataFrame([("net", "/", "block"), (None, "/", "block")],
                                             "host string, path string, verdict string")


def classified(docs, folder):
    labels = docs.sparkSession.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 0)], "doc_id long, quality int")
    return compression_quality.score_quality(docs, compression_quality.fit_quality(docs, labels), score="result")


#: Operators that return a row for every row, and how many rows the filters leave of the odd ones.
OPERATORS = {
    "quality": (lambda docs, folder: quality_rules.judge_quality(docs), 10),
    "licences": (lambda docs, folder: licenses.scan_licenses(docs), 10),
    "benchmark": (lambda docs, folder: decontamination.scan_benchmark(docs, benchmark(docs)), 10),
    "clean": (lambda docs, folder: decontamination.drop_contaminated(docs, benchmark(docs)), 6),
    "urls": (lambda docs, folder: url_filters.judge_urls(docs, rules(docs), "doc_id", "text"), 10),
    "pages": (lambda docs, folder: html_text.extract_pages(docs, html="text"), 10),
    "classifier": (classified, 10),
    "groups": (lambda docs, folder: simhash.near_duplicate_groups(docs), 10),
    "repeats": (lambda docs, folder: suffix_dedup.remove_repeats(docs), 10),
    "encoded": (lambda docs, folder: byte_bpe.bpe_decode(byte_bpe.bpe_encode(docs)), 10),
    "files": (token_rows, 10),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, tmp_path, name):
    operator, expected = OPERATORS[name]
    docs = odd_documents(spark)
    assert len(operator(docs, tmp_path / "odd").collect()) == expected
    assert operator(docs.where("doc_id > 99"), tmp_path / "none").collect() == []


def test_null_ids_and_repeated_ids_in_deduplication(spark):
    long_cut = {(r.doc_id, r.text): len(r.kept) for r in suffix_dedup.remove_repeats(odd_documents(spark)).collect()}
    assert sorted(n for (doc, text), n in long_cut.items() if text and len(text) > 1000)[0] == 0
    left = simhash.keep_one_of_each(odd_documents(spark)).select("doc_id", "text").collect()
    assert sorted(r.doc_id for r in left if r.doc_id is not None) == [1, 1, 1, 2, 4]
    assert [r.text for r in left if r.doc_id is None] == ["no id"]


def test_near_copies_take_no_other_text_of_their_id_along(spark):
    copied = " ".join(f"w{i}" for i in range(400))
    rows = [(1, copied), (2, copied), (2, "a text of its own"), (None, copied), (None, "one more without an id")]
    left = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in left} == {rows[0], rows[2], rows[4]} and len(left) == 3
