"""Aligned tokens against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from marquee.llm import token_alignment as T
from marquee.session import fresh_dir
from tests.llm.conftest import sentence, table


def plain(texts: dict) -> tuple[dict, Counter]:
    """The report of each text and the counts of linked ids, with the tokenizers' own libraries."""
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{T.BYTE_FILE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{T.PIECE_FILE}")
    names, letters = {i: t for t, i in a.get_vocab().items()}, {}
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for text in filter(None, texts.values()):  # the letter that stands for each byte
        letters.update(zip(split.pre_tokenize_str(" " + text)[0][0], b" " + text.encode()))

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    cut, links = {}, Counter()
    for key, text in texts.items():
        ids, ends, groups = {}, {}, []
        if text:
            ids = {"a": a.encode(" " + text, add_special_tokens=False).ids, "b": b.encode(text)}
            parts = {"a": [bytes(letters[c] for c in names[i]) for i in ids["a"]], "b": [b_bytes(i) for i in ids["b"]]}
            if {b"".join(x) for x in parts.values()} != {b" " + text.encode()}:
                ids = {}
        for side in ids:
            at, ends[side] = 0, []
            for part in parts[side]:
                at += len(part)
                ends[side].append(at)
        low, place = {"a": 0, "b": 0}, {side: {end: k + 1 for k, end in enumerate(ends[side])} for side in ids}
        for end in sorted(set(ends.get("a", [])) & set(ends.get("b", []))):
            high_of = {side: place[side][end] for side in ids}
            groups.append(tuple(ids[side][low[side]:high_of[side]] for side in "ab"))
            low = high_of
        cut[key] = ids, groups
        links.update((x[-1], y[-1]) for x, y in groups)
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    out = {}
    for key, (ids, groups) in cut.items():
        own = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[key] = (len(ids.get("a", [])), len(ids.get("b", [])), len(groups), len(own), sum(links[p] == most[p[1]] for p in own),
                    sum(links[p] for p in own), hashlib.sha256(written.encode()).hexdigest() if groups else "")
    return out, links


def test_alignment_equals_plain_byte_ranges(spark, odd, empty):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 60), "ing str ção the it's 12 zx") for _ in range(60)]
    texts += ["<|endoftext|> </s> <s><unk> <0x41>", "a▁b", "  two  spaces \n\n\ttab ", "\U0001f600 你好 Ünï \x00\x7f", "ﬁ  x", " ", "don't"]
    docs = table(spark, texts, 100).union(odd.dropDuplicates(["doc_id"]))
    want, links = plain({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
    assert want[161][0] == 0 and want[160][0] > 0
    folder = os.environ["TOKENIZER_DIR"]
    found, pairs = T.align(docs.repartition(3), f"{folder}/{T.BYTE_FILE}", f"{folder}/{T.PIECE_FILE}", keep=("doc_id", "row", "size"))
    assert found.columns[:3] == ["doc_id", "row", "size"] and found.count() == len(want)
    assert {(r.a, r.b): r.n for r in pairs.collect()} == links

    root = fresh_dir(spark, "test-alignment")
    docs.write.parquet(f"{root}/documents.parquet")
    report = T.document_alignment(spark, root)
    assert report.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {r.doc_id: tuple(r)[1:] for r in report.collect()} == want
    found, pairs = T.align(empty, f"{folder}/{T.BYTE_FILE}", f"{folder}/{T.PIECE_FILE}")
    assert found.isEmpty() and pairs.isEmpty()
