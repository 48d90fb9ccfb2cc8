"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import collections
import gzip
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import (components, jaccard_join, language_id, mixing, packing, personal_data, ppm, repetition, secret_scan, vector_join,
                         web_archive)
from marquee.llm.components import connected_components
from marquee.session import fresh_dir
from tests.llm.conftest import sentence, table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}"


def test_languages_of_held_out_texts(spark, odd, empty):
    rng, sounds = random.Random(1), {"aa": "ka lo mi tu", "bb": "str ech und ei", "cc": "ción que os la"}
    rows = [(i, sentence(rng, rng.randint(5, 60), sounds[lang]), lang) for i in range(600) for lang in [list(sounds)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 450"))
    found = docs.where("doc_id >= 450").select("lang", language_id.identify(spark, model, F.col("text")).alias("r")).collect()
    assert all(r.lang == r.r.lang and 0 <= r.r.score <= 1 for r in found)
    assert sum(r.r.accepted for r in found) >= 0.99 * len(found)
    strange = spark.createDataFrame([("zhqj xvwz qqjx zvhw " * 20,)], "text string")  # made up: no language of the model
    assert not strange.select(language_id.identify(spark, model, F.col("text")).alias("r")).first().r.accepted
    got = [r.r for r in odd.orderBy("doc_id").select("doc_id", language_id.identify(spark, model, F.col("text")).alias("r")).collect()]
    assert [r.lang == "und" and r.score == 0 for r in got[:4]] == [True, True, True, False]
    rare = spark.createDataFrame([("\U00020020",), ("\U0001f600",)], "text string")  # a letter beyond 16 bits, and none
    assert [r.r.lang == "und" for r in rare.select(language_id.identify(spark, model, F.col("text")).alias("r")).collect()] == [False, True]
    assert language_id.fit(empty).languages == []


def test_trie_probabilities_sum_to_one_and_match_plain_ppm():
    docs = [b"abracadabra abrac", b"cadabra", b""]
    strings, counts, _ = ppm._strings(docs)
    trie = ppm.ByteTrie(*np.unique(strings[counts], return_counts=True))
    seen = [collections.defaultdict(collections.Counter) for _ in range(ppm.DEPTH + 1)]
    for d in docs:
        padded = b"\xff" * ppm.DEPTH + d + b"\xff"
        for i in range(ppm.DEPTH, len(padded)):
            for k in range(ppm.DEPTH + 1):
                seen[k][padded[i - k:i]][padded[i]] += 1

    def plain(context: bytes, byte: int) -> float:
        p, gone = 1.0, set()
        for k in range(ppm.DEPTH, -1, -1):
            left = {b: n for b, n in seen[k][context[len(context) - k:]].items() if b not in gone}
            if byte in left:
                return p * left[byte] / (sum(left.values()) + len(left))
            if left:
                p *= len(left) / (sum(left.values()) + len(left))
            gone |= set(left)
        return p / (256 - len(gone))

    for context in (b"dabra", b"zzabr", b"zzzzz", b"\xff" * 5):
        got = 10 ** trie.log10(np.array([int.from_bytes(context + bytes([b]), "little") for b in range(256)], np.uint64))
        assert got.sum() == pytest.approx(1, abs=1e-6)
        assert got == pytest.approx([plain(context, b) for b in range(256)], rel=1e-5)


@pytest.mark.parametrize("frequent", [3, 400_000])
def test_word_scores_equal_a_plain_count(spark, odd, frequent):
    rows = odd.select("doc_id", "text").collect()
    learn = [r.text or "" for r in rows if r.doc_id % 3]
    known = collections.Counter(w for t in learn for w in t.encode().lower().split())
    n, v = sum(known.values()) + len(learn), len(known) + 1
    got = ppm.score(odd, F.col("doc_id") % 3 != 0, frequent_words=frequent).collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: (r.text or "").encode().lower().split() for r in rows}
    for r in got:
        own = texts[r.doc_id]
        base = sum(math.log10((known[w] + 1) / (n + v + 1)) for w in own) + math.log10((len(learn) + 1) / (n + v + 1))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) + 1, sum(w in known for w in own) + 1, n)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_text_scores_use_all_strings_however_few_are_frequent(spark, odd):
    docs = odd.union(table(spark, ["a b c d e g", "Été 你们", "zq"], 50))
    got = [{r.doc_id: r.score for r in ppm.score(docs, F.col("doc_id") < 50, frequent_strings=n).collect()} for n in (20, 2_000_000)]
    rows = {r.doc_id: (r.text or "").encode().lower() for r in docs.select("doc_id", "text").collect()}
    learn = [(r.text or "").encode().lower() for r in docs.where("doc_id < 50").select("text").collect()]
    strings, counts, _ = ppm._strings(learn)
    trie = ppm.ByteTrie(*np.unique(strings[counts], return_counts=True))
    for i, text in rows.items():
        strings, counts, _ = ppm._strings([text])
        assert [g[i] for g in got] == pytest.approx([trie.log10(strings[counts]).sum()] * 2, rel=1e-5)


def test_near_duplicates_equal_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)  # groups then span several blocks
    rng, texts = random.Random(2), []
    for group in range(12):
        base = sentence(rng, 120, "ka lo mi tu re").split()
        for _ in range(1 + 5 * group):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    docs = table(spark, texts, first=100).union(odd)
    sets = {}
    for r in docs.select("doc_id", "text").collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = {i: [j for j, b in sets.items() if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in sets.items()}
    got = {r.doc_id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i, own in links.items():
        assert all(got[j].class_id == got[i].class_id for j in own) and got[i].class_id <= i


def test_a_long_chain_of_similar_documents_is_compared_by_prefix(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 64)
    rng = random.Random(4)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(5100)]
    docs = table(spark, [" ".join(words[5 * k:5 * k + 100]) for k in range(1000)])
    # Each text shares at least 0.8 of its 96 shingles with the two texts before and after it.
    want = [sum(0 <= k + d < 1000 for d in (-2, -1, 1, 2)) for k in range(1000)]
    got = sorted(jaccard_join.near_duplicates(docs).collect())
    assert {r.class_id for r in got} == {got[0].doc_id}
    assert all(r.n_links <= n for r, n in zip(got, want)) and sum(r.n_links for r in got) >= 0.99 * sum(want)


def test_components_equal_those_of_one_task(spark, monkeypatch):
    rng = random.Random(6)
    edges = spark.createDataFrame([(rng.randrange(400), rng.randrange(400)) for _ in range(230)], "a long, b long")
    whole = set(map(tuple, connected_components(edges).collect()))
    monkeypatch.setattr(components, "TASK_EDGES", 20)
    assert set(map(tuple, connected_components(edges).collect())) == whole


def test_documents_exactly_at_the_threshold_are_linked(spark):
    words = [f"w{i}" for i in range(104)]
    docs = table(spark, [" ".join(words[:84]), " ".join(words)])  # 80 of 100 n-grams in common
    assert [(r.class_id, r.n_links) for r in jaccard_join.near_duplicates(docs).collect()] == [(0, 1)] * 2


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{100 + i: 100 for i in range(40)}}


def test_well_formed_personal_data_equals_plain_patterns():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices("ab@.-_ +()1234500 25", k=rng.randint(1, 50))).replace("b", "4111111111111111")
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if low <= len(digits) <= high and (kind == "phone" or personal_data.luhn(digits)):
                    plain.append((kind, *m.span()))
        assert personal_data.well_formed(text) == plain


def test_unlabelled_classifier_adds_spelled_addresses(spark, odd, empty):
    # Made-up personal data.
    texts = [f"write to ann{i}@site.com or call +1 (212) 555-{1000 + i} now" for i in range(60)]
    texts += [f"mail bob{i} (at) site (dot) com today" for i in range(20)] + ["order no 123 456 7890 and version 1.2.3"] * 5
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert all([s.kind for s in found[i]] == ["email", "phone"] for i in range(60))
    assert all([s.kind for s in found[i]] == ["email"] and not found[i][0].strict for i in range(60, 80))
    assert all(not found[i] for i in range(80, 85))
    assert all(not r.spans for r in personal_data.find_personal_data(odd).collect())
    assert personal_data.find_personal_data(empty).isEmpty()


@pytest.mark.parametrize("window", [64, 2048])
def test_packing_is_an_exact_round_trip(spark, odd, window):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 90), "Ka lo' mi, Tü 7 ###") for _ in range(200)]
    texts += ["one<|endoftext|>two <|startoftext|>, <|ENDOFTEXT|> x<|endoftext|"]
    docs = odd.dropDuplicates(["doc_id"]).union(table(spark, texts, 100)).repartition(5)
    encode = Tokenizer.from_file(tokenizer()).encode
    want = {r.doc_id: np.array(encode(r.text or "", add_special_tokens=False).ids + [1], "<u4") for r in docs.select("doc_id", "text").collect()}
    pieces = packing.pack(docs, tokenizer(), window=window, open_windows=4).collect()
    seen = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == seen[p.doc_id] and p.doc_tokens == len(want[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(want[p.doc_id][p.start:p.start + p.length].tobytes())
        seen[p.doc_id] += p.length
    assert seen == {i: len(x) for i, x in want.items()}
    fill = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert all(n <= window and n & (n - 1) == 0 for n in fill.values())


def test_mix_meets_its_targets(spark, odd, empty):
    rng = random.Random(6)
    docs = table(spark, [sentence(rng, rng.randint(1, 80), "ka lo mi") for _ in range(900)])
    planned, sizes = mixing.plan(docs)
    rows = mixing.repeats(sizes, planned, key="key").collect()
    assert {r.key: r.size for r in rows} == {r.doc_id: len(WORDS.findall(r.text)) for r in docs.collect()}
    total, by_source = sum(r.size for r in rows), collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(x[0].mix.target for x in by_source.values()) == pytest.approx(1.5 * total)
    for own in by_source.values():
        assert abs(sum(r.size * r.mix.times for r in own) - own[0].mix.target) <= 80
        assert own[0].mix.target <= 2 * sum(r.size for r in own) + 1e-6 and max(r.mix.times for r in own) <= 2
    times = {r.key: r.mix.times for r in rows if r.mix.times}
    assert collections.Counter(r.doc_id for r in mixing.mix(docs.repartition(7)).collect()) == times
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(empty).isEmpty()


def test_taken_buckets_equal_a_plain_walk(spark):
    rng = random.Random(11)
    docs = table(spark, ["ka " * rng.choice([0, 1, 3, 40, 2000]) for _ in range(7000)]).withColumn("source", F.when(F.col("doc_id") % 4 > 0, "one"))
    planned, sizes = mixing.plan(docs, total_share=1.3)
    rows, got = sizes.collect(), {r.source: r for r in planned.collect()}
    taken = {r.key for r in mixing.repeats(sizes, planned, key="key").collect() if r.mix.times > got[r.source].whole}
    for source, plan in got.items():
        own = [r for r in rows if r.source == source]
        room, want = plan.target - plan.whole * plan.source_size, set()
        for bucket in range(plan.buckets):
            inside = sorted((r.position, r.key, r.size) for r in own if r.position % plan.buckets == bucket)
            for _, key, size in inside:
                if size <= room:
                    room -= size
                    want |= {key} if size else set()
        assert {r.key for r in own if r.size and r.key in taken} == want


def test_mix_fills_the_room_beside_a_long_document(spark):
    texts = ["ka " * 4000] + ["lo " * 10] * 3600  # the first holds a tenth of the words
    docs = table(spark, texts).withColumn("source", F.lit("one"))
    bucket = F.pmod(F.xxhash64(F.lit(mixing.SEED), F.col("doc_id")), F.lit(-(-len(texts) // mixing.BUCKET_ROWS)))
    long = docs.where("doc_id = 0").select(bucket).first()[0]
    before = 10 * docs.where(bucket < long).count()
    planned, sizes = mixing.plan(docs, total_share=1 + (before + 3500) / 40_000)  # the long document just doesn't fit
    taken = mixing.repeats(sizes, planned, key="key").agg(F.sum(F.col("size") * F.col("mix.times"))).first()[0]
    assert 0 <= 40_000 + before + 3500 - taken <= 10


def test_repetition_counts_equal_a_plain_count():
    rng = random.Random(7)
    texts = ["", " \n ", "a", "a b c a b c", "x\nx\n\nx", "é# é#"] + ["".join(rng.choices("ab \n#", k=rng.randint(1, 80))) for _ in range(500)]
    got = repetition.measure([t.encode() for t in texts])
    for i, text in enumerate(texts):
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        threes = list(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(threes) if threes.count(w) > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(int(got[c][i]) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_repetition_rules_drop_loops_and_keep_prose(spark, odd):
    rng = random.Random(8)
    prose = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(300))
    loop = "the same seven words come again here " * 30
    header = "A header of eight words that comes twice.\n"
    texts = [sentence(rng, 200, "ka lo mi tu re so"), loop, "short text", f"{prose} {loop}", f"{header}{prose[:600]}\n{header}"]
    got = repetition.measure([t.encode() for t in texts])
    assert got["kept"].tolist() == [True, False, False, False, True]
    assert got["base_failed"].tolist() == [False, True, True, False, False]  # the loop within prose is found by its n-grams alone
    assert odd.select(repetition.repetition(spark, F.col("text")).alias("r")).where("r.n_words IS NULL").isEmpty()


def test_derived_records_refer_to_their_source(spark, tmp_path):
    page = "<html><head><title>A &amp; B</title><script>var t='</p>';</script></head><body><p>One <b>two</b><p>three<a href='/x'>link</a></body></html>"
    rows = [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", page, None), ("<urn:uuid:2>", None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string")
    records = web_archive.derived_records(responses)
    got = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(got) == 4 and got["<urn:uuid:1>", "conversion"].block == "One two\nthreelink" and got["<urn:uuid:2>", "conversion"].block == ""
    fields = got["<urn:uuid:1>", "metadata"].block.split("\r\n")
    assert {"title: A & B", "outlink: /x", "source-header: Server: s", f"source-payload-digest: {web_archive.digest(page.encode())}"} <= set(fields)
    web_archive.write_archive(records.coalesce(1), str(tmp_path / "archive"))
    data, read = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "archive").glob("*.gz")), []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        read.append(data[:size].decode())
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert sorted(read) == sorted(r.block for r in got.values())


@pytest.mark.parametrize("page,title,links,text", [
    ("a<title>T", "", [], "a\nT"), ("<TITLE>x</title ><title>y</title>z", "x", [], "z"), ("a<!-- <p> -->b<!--c", "", [], "a b"),
    ('<a title="1>0" href=x>l</a><a data-href=y>', "", ["x"], "l"), ("a<script>b", "", [], "a"), ("1 < 2 <b>3</b> <p 'x>4", "", [], "1 < 2 3 \n4".replace(" \n", "\n")),
])
def test_malformed_pages(page, title, links, text):
    assert web_archive.read_page(page) == (title, links, text)


@pytest.mark.parametrize("read,piece", [  # made-up addresses, numbers and tokens
    (web_archive.read_page, "<a "), (web_archive.read_page, "<title>"), (web_archive.read_page, "<a '"), (web_archive.read_page, "<!--"),
    (web_archive.read_page, "<script"), (secret_scan.find_secrets, "ghp_" + "a1" * 20 + " "), (lambda t: personal_data_spans(t), "call 212-555-1234 "),
    (lambda t: personal_data_spans(t), "a.b(at)"), (lambda t: personal_data_spans(t), "x" * 50)])
def test_a_megabyte_of_anything_takes_seconds(read, piece):
    start = time.process_time()
    read(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def personal_data_spans(text):
    batch = pa.RecordBatch.from_pydict({"row": [1], "text": [text]})
    return next(personal_data._find(iter([batch]))).column("found").to_pylist()[0]


def test_long_spelled_addresses_are_found_whole():
    text = "mail " + "x" * 100 + " (at) site (dot) com"  # made up
    assert [text[f["start"]:f["end"]] for f in personal_data_spans(text)] == [text[5:]]


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 50)
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(300, 16))
    x = np.concatenate([centers, centers[:5].repeat(60, 0) + 0.1 * rng.normal(size=(300, 16)), centers[:20], 3 * centers[5:6]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (0, x[0].tolist())]
    got = {r.vec_id: r for r in vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum()
    assert len(got) == len(x) + 4 and all(got[i].n_links == 0 and got[i].kept for i in range(9000, 9004))


def test_pairs_are_found_when_the_sample_holds_few_of_them(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "SAMPLE", 300)
    monkeypatch.setattr(vector_join, "CELL_ROWS", 4)
    rng = np.random.default_rng(10)
    x = rng.normal(size=(3000, 16))
    x = np.concatenate([x, x + 0.42 * rng.normal(size=x.shape)])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum() - len(x)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert vector_join.similar_vectors(rows).agg(F.sum("n_links")).first()[0] >= 0.99 * links


def test_secrets_are_found_whole():
    # Made-up keys and tokens.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEpAIB/+" * 3000
    encrypted = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C\n\n" + body + "\n"
    token = "eyJ" + "x" * 9000 + ".eyJ" + "y" * 9000 + "." + "z" * 5000
    for secret in (f"{begin}\\n{body}\\n{end}", begin + encrypted + end, begin + encrypted, f"{begin}\\n{body}", token):
        text = f"see -{secret}! more"
        assert [text[a:b] for a, _, _, b in secret_scan.find_secrets(text)] == [secret]
    text = f'secret: "{begin}\n{body}\n{end}"'
    assert max(b for _, _, _, b in secret_scan.find_secrets(text)) == len(text) - 1
    assert not secret_scan.find_secrets("-eyJaaaaaaaaa" * 50_000)


def test_ledger_scans_each_blob_once_for_each_rules_version(spark, odd, empty):
    # Made-up secrets.
    texts = ['token = "abcdef123456"', 'token = "abcdef123456"', "AKIA" + "A" * 16, "clean", "password: short1 and " + "0af1" * 8]
    docs, ledger = table(spark, texts, 50).union(odd), fresh_dir(spark, "test-ledger")
    first = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings] for r in secret_scan.scan(docs, ledger).collect()}
    assert first[50] == first[51] == [("assign", 0, 21)] and first[53] == [] and [f[0] for f in first[54]] == ["assign", "hex"]
    blobs = docs.selectExpr("coalesce(text, '')").distinct().count()
    assert secret_scan.read_ledger(spark, ledger).count() == blobs
    more = docs.union(table(spark, ["a new text"], 90))
    again = secret_scan.scan(more, ledger)
    assert secret_scan.read_ledger(spark, ledger).count() == blobs + 1 and again.count() == more.count()
    secret_scan.scan(docs, ledger, rules="2").count()
    assert secret_scan.read_ledger(spark, ledger).count() == 2 * blobs + 1
    redacted = secret_scan.scan(docs.where("doc_id = 50"), ledger, path=("doc_id", "text")).select(secret_scan.redacted(F.col("text"), F.col("findings"))).first()[0]
    assert redacted == '[assign]"' and secret_scan.scan(empty, ledger).isEmpty()
