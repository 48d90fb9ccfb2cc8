"""Benchmark passages in documents, against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination as D
from marquee.session import fresh_dir
from tests.llm.conftest import sentence, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, n=10):
    """Words hit and items found, by comparing every window of every item with every window of the text."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for k in range(len(w) - n + 1) if len(w) >= n else range(min(len(w), 1)):
            window = w[k:k + n]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus(spark, odd):
    rng = random.Random(1)
    items = [(i, sentence(rng, rng.randint(8, 40), "Ka lo, mi-tu é")) for i in range(30)]
    items += [(100, "one two"), (101, items[0][1]), (101, None), (102, ""), (None, "nameless item text"), (103, "ÉTÉ"), (9, "...")]
    texts = [sentence(rng, 60, "ka lo mi") for _ in range(20)]
    for i in range(60):
        item = rng.choice(items)[1] or ""
        part = item.split(" ")[rng.randint(0, 3):][:rng.randint(5, 40)]
        texts.append(f"{sentence(rng, rng.randint(0, 9), 'ka lo')} {' ?! '.join(part).upper()}\n{sentence(rng, 5, 'ka lo')}")
    texts += ["One, TWO!", "a nameless--item.text", "one", "ÉTÉ été"]
    return table(spark, texts, 100).union(odd), items


@pytest.mark.parametrize("max_windows", [D.MAX_WINDOWS, 150])
def test_passages_equal_a_plain_search(spark, corpus, max_windows):
    docs, items = corpus
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = D.find_passages(docs, benchmark, keep=("doc_id", "size"), max_windows=max_windows).collect()
    assert len(got) == docs.count()
    for r in got:
        if len(r.text or "") < 5000:
            assert (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) == plain(r.text, items)


def test_texts_lose_passages_or_go(spark, odd, empty):
    item = " ".join(f"w{i}" for i in range(12))
    texts = [f"Keep this, please: {item.upper()}. And all of these many words that stay here too.", f"only {item}", "clean text", None]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = table(spark, texts)
    kept = D.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: "Keep this, please: And all of these many words that stay here too.", 2: "clean text", 3: None}
    assert D.decontaminate(odd, benchmark).count() == odd.count() and D.decontaminate(empty, benchmark).isEmpty()
    assert D.decontaminate(docs, benchmark.limit(0)).count() == 4


def test_document_report(spark, corpus):
    docs, items = corpus
    root = fresh_dir(spark, "test-decontamination")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    texts = {r.doc_id: r.text for r in docs.where(F.length("text") < 5000).collect()}
    report = D.document_contamination(spark, root)
    assert [f.dataType.simpleString() for f in report.schema] == ["bigint"] * 4 + ["string", "boolean"]
    for r in report.collect():
        if r.doc_id in texts:
            n, hit, found = plain(texts[r.doc_id], items)
            assert tuple(r) == (r.doc_id, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), hit > 0)
