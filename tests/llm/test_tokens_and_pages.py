import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow.parquet as pq
import regex
import tiktoken

from fuelwatch.llm import byte_bpe, compression_quality, html_text, token_files
from llm.helpers import invented_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(count):
    draw = random.Random(5)
    parts = ["a", "é", "1", "'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", "　", "!", "'s", "''",
             "\x1c", "٣", "語", "\U0001f642", "\r\n", "<|endoftext|>"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(count)]


def test_pieces_equal_those_of_the_pattern():
    texts = odd_texts(5000)
    assert byte_bpe.split_texts(texts, byte_bpe.character_classes()) == [regex.findall(PATTERN, t) for t in texts]


def expected_ids(texts):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return [library.encode_ordinary(t) for t in texts]


def test_encoding_equals_the_library_and_decodes(spark):
    texts = odd_texts(100) + invented_texts(6, 40)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = expected_ids(texts)
    for row in byte_bpe.bpe_decode(byte_bpe.bpe_encode(docs)).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected[row.doc_id]
        assert row.decoded.decode() == texts[row.doc_id]


def test_token_files_in_order_of_ids(spark, tmp_path):
    texts = odd_texts(60) + invented_texts(7, 20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    path = os.path.join(tmp_path, "ids")
    token_files.write_token_files(docs, path)
    found = {r.doc_id: r for r in token_files.token_positions(token_files.read_token_files(spark, path)).collect()}
    start = 0
    for doc_id, ids in enumerate(expected_ids(texts)):
        data = np.array([*ids, 0], "<u4")
        assert tuple(found[doc_id])[1:] == (start, len(data), zlib.crc32(data.tobytes()))
        start += len(data)


def test_classifier_tells_held_out_texts_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = compression_quality.score_quality(docs, compression_quality.fit_quality(docs, labels))
    rows = (scored.join(labels, "doc_id").where(compression_quality.held_out(scored.doc_id))
            .select("score", "quality").collect())
    right = sum((r.score >= compression_quality.THRESHOLD) == (r.quality == 1) for r in rows)
    assert len(rows) > 500 and right / len(rows) > 0.96
    assert sum(r.quality == 1 and r.score < compression_quality.THRESHOLD for r in rows) < 0.01 * len(rows)


def test_every_chosen_row_shapes_its_dictionary(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefgh ", k=600)) for _ in range(4000)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    model = compression_quality.fit_quality(docs.drop("quality"), docs.drop("text"), fit_rows=2400)
    for content in (model.good, model.bad):
        excerpts = content.decode().split("\n")
        assert len(excerpts) == 600 and {len(e) for e in excerpts} == {512}
        sizes = compression_quality.compressed_sizes([excerpts[0], excerpts[-1]], content, b"\n" * 8)
        assert (sizes[:, 1] < 0.1).all()


def test_main_text_without_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="wrap"><h1>Head &amp; line</h1><p>Some <b>bold</b>
      text that goes on for a while.<p>Short.<ul><li>one<li>two</ul><form>Name</form>
    <div id="comments">Me too!</div></div><div class="cookie-notice">We use cookies</div><footer>Foot</footer>"""
    assert html_text.extract_text(page) == "Head & line\nSome bold text that goes on for a while.\nShort.\none\ntwo"
    assert html_text.extract_text("<article><p>Hi</article><div class=ad>A far longer text of an advert</div>") == "Hi"
    assert [html_text.extract_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]


def test_main_text_inside_elements_named_like_asides():
    text = "A text that goes on for a while. " * 9
    for wrapper in ('div class="content has-sidebar"', 'div class="no-comments"', 'div class="page social"', "form"):
        for inner in ("article", "div"):
            page = (f"<body><{wrapper}><{inner}><p>{text}</p></{inner}><div class=sidebar>Beside it</div>"
                    f"<form>Your name</form></{wrapper.split()[0]}><p>Imprint</p>")
            assert html_text.extract_text(page).split("\n")[0] == text.strip(), (wrapper, inner)
            assert "Beside" not in html_text.extract_text(page) and "name" not in html_text.extract_text(page)
    comments = f"<div id=comments><article class=comment>{'I say so too. ' * 90}</article></div>"
    assert html_text.extract_text(f"<div><p>{text}</p></div>{comments}") == text.strip()
    assert html_text.extract_text(f"<main><p>{text}</p>{comments}</main>") == text.strip()


def test_density_finds_the_article_without_its_tag(data_dir):
    pages = pq.read_table(f"{data_dir}/sf0.01/pages.parquet", columns=["html"])["html"].to_pylist()
    for page in pages:
        plain = re.sub(r"(</?)(?:article|main)\b", r"\1div", page or "", flags=re.I)
        assert html_text.extract_text(plain) == html_text.extract_text(page)


def test_headlines_in_their_own_element_stay_and_unseen_text_goes():
    text = "This is a sentence of the article. " * 12
    page = (f"<nav><a href=x>Menu</a></nav><div><div><h1>Headline</h1></div><div><p>{text}</p><p>{text}</p></div></div>"
            "<div style='color: red; display:none'>Unseen</div><div><a href=y>Elsewhere</a></div>")
    assert html_text.extract_text(page) == "\n".join(["Headline", text.strip(), text.strip()])


def test_unclosed_elements_cost_no_search():
    pages = ["<b>" * 30_000 + "</i>" * 30_000 + "end", "<table><tr><td>" + "<b>" * 30_000 + "<div>x" * 30_000]
    began = time.process_time()
    assert html_text.extract_text(pages[0]) == "end" and html_text.extract_text(pages[1]).count("x") == 30_000
    assert time.process_time() - began < 20  # a search through all open elements takes minutes
