import random

import numpy as np
import pytest

from fuelwatch.llm import simhash, suffix_dedup
from fuelwatch.operators.components import connected_components
from llm.helpers import invented_texts


def cut_by_hand(rows):
    """What remains of each text by the rule itself, string by string."""
    first = {}
    for doc, text in sorted(rows):
        data = text.encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    remains = {}
    for doc, text in rows:
        data, gone = text.encode(), set()
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone.update(range(i, i + 50))
        remains[doc] = bytes(c for i, c in enumerate(data) if i not in gone)
    return remains


@pytest.mark.parametrize("options", [{}, {"chunk_bytes": 5000}, {"chunk_bytes": 5000, "spread_chunks": 1}])
def test_repeats_are_cut_as_by_hand(spark, options):
    rows = [(3 * i, text) for i, text in enumerate(invented_texts(3, 120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs, **options).collect()}
    assert kept == cut_by_hand(rows)


def test_lines_that_differ_in_one_number_are_told_apart(spark):
    texts = []
    for seed in (30, 82, 94, 101, 177, 192):  # made-up log lines that repeat themselves
        draw = random.Random(seed)
        line = "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(17, 34))) * 5
        places = [draw.randrange(40, 90)] * 10
        texts += [line[:k] + str(i) + line[k:] for i, k in enumerate(places)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(docs).collect()} == cut_by_hand(rows)


def test_texts_that_many_chunks_share_are_not_sent():
    entries = np.array([(1, 10, 0)] * 3 + [(2, 20, 0), (2, 21, 0), (2, 21, 0)], suffix_dedup.ENTRY)
    docs = np.array([7, 5, 9, 4, 3, 8])
    gone, stays, sent = suffix_dedup.GONE, suffix_dedup.STAYS, suffix_dedup.SENT
    assert suffix_dedup.run_states(entries, docs, 200).tolist() == [gone, stays, gone, sent, sent, gone]


def test_links_join_all_close_fingerprints():
    draw = np.random.default_rng(4)
    centres = draw.integers(0, 2**64, 40, dtype=np.uint64)
    values = {int(c) for c in centres}
    for c in centres[:20]:
        near = int(c)
        for _ in range(15):  # a chain that leads away from its centre
            near ^= sum(1 << int(b) for b in draw.integers(0, 64, 3))
            values.add(near)
    values = np.array(sorted(values), np.uint64)

    def components(links):
        root = {int(v): int(v) for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for a, b in links:
            a, b = find(int(a)), find(int(b))
            root[max(a, b)] = min(a, b)
        return {v: find(v) for v in root}

    brute = [(a, b) for a in values for b in values if a < b and int(a ^ b).bit_count() <= 4]
    for count in (2, 10**6, 10**9):
        masks = simhash.block_masks(4, count)
        links = [pair for mask in masks for pair in simhash.close_pairs(values, mask, 4)]
        assert components(links) == components(brute)


def test_fingerprint_bits_by_majority():
    hashes = np.array([0b111, 0b011, 0b001, 2**63], np.uint64)
    assert simhash.fingerprint(hashes) == 0b001
    assert simhash.fingerprint(np.array([2**63], np.uint64)) == -(2**63)
    assert simhash.fingerprint(simhash.shingle_hashes(" \n")) == 0


def test_near_copies_keep_the_least_id(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (4, text + " end"), (7, text.upper()), (5, "something else entirely"), (6, ""), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {9: 4, 4: 4, 7: 4, 5: 5, 6: 6, 8: 6}
    assert sorted(r.doc_id for r in simhash.keep_one_of_each(docs).collect()) == [4, 5, 6]


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(60, 10), (3, 2), (2, 3), (5, 5), (100, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 10 for i in range(11, 61)} | {3: 2, 100: 2}
