"""Ranked documents, hard negatives and page verdicts against plain versions of the same rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sondeo.llm import addresses, lexical, negatives

WORDS = "the of and río Straße casa perro gato 12 x9 Ñu tea zinc moon elk fig oak".split()


def plain_ranking(docs: list, items: list, k: int) -> list:
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda letter: letter[0].lower(), t) for t in found]

    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, found) for doc, found in held if found]
    total, holding = sum(f.total() for _, f in held), Counter(t for _, f in held for t in f)
    result = []
    for item, text in items:
        scored = []
        for doc, found in held:
            length = 10 + 90 * found.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) * (10 ** 9 * found[t] // (1000 * found[t] + 8 * length))
                        for t in set(terms(text)) if t in found)
            if score and doc is not None:
                scored.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical, "POSTINGS", 2000)  # several tries in a task
    random = np.random.default_rng(8)
    chance = 1 / np.arange(1, len(WORDS) + 1)
    docs = [(k, " ".join(random.choice(WORDS, random.integers(1, 40), p=chance / chance.sum()))) for k in range(1500)]
    docs += [(k, "Elk, moon; TEA!") for k in range(2000, 2100)]  # many ties
    docs += [(3000, None), (3001, ""), (3002, "?! \n"), (None, "elk moon"), (3003, "fig " * 200_000)]
    items = [(0, "the ELK and the moon"), (1, "río straße Ñu"), (2, "fig fig"), (3, ""), (4, None), (5, "nowhere")]
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items + items[:1], "item_id int, text string")
    found = lexical.ranked_documents(table, asked, k=7, block=4).collect()
    assert sorted(map(tuple, found)) == plain_ranking(docs, items, 7)


def test_ranking_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "elk")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "elk")], "item_id long, text string")
    assert lexical.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical.ranked_documents(docs, items.where("false")).count() == 0


def plain_negatives(rows: dict, anchors: list, positives: int, wanted: int) -> list:
    result = []
    for anchor in anchors:
        label, vector = rows[anchor]
        order = sorted((-sum(a * b for a, b in zip(vector, other)), key, kind) for key, (kind, other) in rows.items() if key != anchor)
        for score, positive, _ in [r for r in order if r[2] == label][:positives]:
            fit = [(key, -s) for s, key, kind in order if kind != label and 30 * -score <= 100 * -s <= 90 * -score][:wanted]
            result += [(anchor, positive, rank, key, -score, s) for rank, (key, s) in enumerate(fit, 1)]
    return sorted(result)


def test_negatives_equal_a_full_search(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 8)) * 60
    rows = {k: (k % 4, np.floor(centres[k % 12] + random.normal(size=8) * 12).tolist()) for k in range(2500)}
    rows |= {k: (k % 2, rows[7][1]) for k in range(3000, 3040)}  # one vector many times
    rows |= {4000: (9, rows[0][1]), 4001: (0, [0.0] * 8)}  # a label of its own, no direction
    odd = [(5000, None, [1.0] * 8), (5001, 1, None), (5002, 1, [1.0]), (None, 1, [1.0] * 8), (5003, 1, [1e300] * 8), (7, *rows[7])]
    table = spark.createDataFrame([(k, *r) for k, r in rows.items()] + odd, "vec_id long, label int, vector array<double>")
    anchors = [*range(0, 2500, 50), 3000, 4000, 4001]
    found = negatives.hard_negatives(table, F.col("vec_id").isin(anchors), negatives=6, cell_rows=40, sample_rows=1000)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, anchors, 5, 6)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_far_cells_are_not_read(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(16, 8)) * 500
    rows = [(k, 0, np.floor(centres[k % 16] + random.normal(size=8)).tolist()) for k in range(4000)]
    index, _ = negatives.build_index(spark.createDataFrame(rows, "id long, label long, vector array<double>"), 50, 4000)
    visited = list(index.visit(np.array(rows[0][2])))
    bounds = [most for _, most in visited]
    assert bounds == sorted(bounds, reverse=True) and sum(index.sizes[cell] for cell, _ in visited) == 4000
    near = sorted((sum(a * b for a, b in zip(rows[0][2], r[2])) for r in rows), reverse=True)[5]
    assert sum(index.sizes[cell] for cell, most in visited if most >= near) < 1000


# Invented pages: a rule of its own, aliases over two steps, a group with both verdicts, odd urls.
PAGES = [
    (1, "HTTP://Shop.Bad.org/en/x?y=1", ""),
    (2, "http://one.info/a", "<LINK REL='canonical' HREF='//shop.bad.org/en/x?y=1'>"),
    (3, "https://two.info/b/c#top", '<meta http-equiv="refresh" content="0; url=http://one.info/a">'),
    (4, "http://good.bad.org/en/", '<link href="http://shop.bad.org/en/x?y=1" rel="canonical">'),
    (5, "http://three.info/d/e", '<link rel="stylesheet" href="http://shop.bad.org/en/x"><link rel=canonical href=f>'),
    (6, "http://three.info/d/f", ""),
    (7, "http://notbad.org/en/x", None),
    (8, None, '<link rel="canonical" href="/x">'),
    (9, "no address", ""),
    (10, "http://bad.org", ""),
    (11, "http://four.info?q=http://bad.org/en/", '<link rel="canonical" href="http://bad.org/en/only-linked">'),
    (11, "http://four.info?q=http://bad.org/en/", '<link rel="canonical" href="http://bad.org/en/only-linked">'),
]


def test_verdicts_follow_rules_then_aliases(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, host string")
    rules = [("bad.org", "/en/", "block"), ("org", "/", "allow")]

    def verdicts(rules):
        table = spark.createDataFrame(rules, "host string, path string, verdict string")
        found = addresses.judged(pages, table, addresses.page_links(pages)).collect()
        assert len(found) == len(PAGES)
        return {r.page_id: r for r in found}

    found = verdicts(rules)
    assert [k for k, r in sorted(found.items()) if r.verdict == "block"] == [1, 2, 3, 4, 11]
    assert found[1][1:] == ("shop.bad.org", "/en/x", "bad.org/en/", "block")
    assert found[7].rule == "org/" and found[10].rule is None and (found[8].host, found[9].path) == ("", "")
    assert found[11][1:4] == ("four.info", "", None)

    found = verdicts(rules + [("good.bad.org", "/en/", "allow")])  # an allowed alias speaks for those without a rule
    assert [k for k, r in sorted(found.items()) if r.verdict == "block"] == [1, 11]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(addresses.RULES, "host string, path string, verdict string")
    assert addresses.judged(pages, rules, addresses.page_links(pages)).count() == 0
