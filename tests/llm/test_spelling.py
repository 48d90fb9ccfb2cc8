"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marquee.llm import spelling
from tests.llm.conftest import table


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain(texts: list[str | None]) -> dict:
    """word: (form, root, n, n_near, form_n), comparing every word with every other."""
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in near.items() if xs}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_all_pairs(spark, odd, empty):
    rng, words = random.Random(3), []
    for _ in range(60):
        word = "".join(rng.choices("abéÿ", k=rng.randint(4, 9)))
        for _ in range(12):
            words += [word] * rng.choice([1, 2, 3, 3, 4, 6, 9, 20])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "É", word[at] + "b", word[at] + word[at]]) + word[at + 1:]
    rng.shuffle(words)
    texts = [rng.choice(" -1×").join(words[k:k + 40]).upper() if k % 80 else " ".join(words[k:k + 40]) for k in range(0, len(words), 40)]
    docs = table(spark, texts).union(odd)
    want = plain([r.text for r in docs.select("text").collect()])
    got = spelling.spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == want
    assert sum(x[1] not in (w, x[0]) for w, x in want.items()) >= 3  # some words lead to their root over others
    assert spelling.spelling_variants(empty).isEmpty()


@pytest.mark.parametrize("letters", ["aab", "abcdefgh"])
def test_near_words_equal_all_pairs(spark, letters):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(300)})
    words = sorted({*words, *(w[:k] + w[k + 1:] for w in words[::3] for k in (0, len(w) - 1) if len(w) > 4)})
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, got)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_words_are_never_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("concat('word', id) AS word", "id + 3 AS n").write.parquet(str(tmp_path / "words"))
    words = spark.read.parquet(str(tmp_path / "words"))
    for found in (spelling.near_words(words), spelling.group_variants(words)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
