"""Alignment of the tokens of two tokenizers over a corpus.

Each text is encoded by a byte-level tokenizer (A) and by a piece tokenizer (B).
Wherever tokens of both end at the same byte, a group ends, and the two tokens
that end there are linked. How often each pair of ids is linked in the corpus says
which B token stands for an A token, to carry embeddings or labels over.

Most groups hold one token of each kind with the same bytes. A map from each A id
to the B id with its bytes is made in advance, so a task counts these links in one
vector as long as the vocabulary. Only the links of other groups are counted by
pair and shuffled. One of two linked tokens ends with the other's bytes, so there
are no more different pairs than the vocabularies have bytes; their counts are
broadcast to score the documents.

A text counts with a space before it, as B encodes it. Null and empty texts, and
those whose tokens don't give back their bytes (B writes some characters anew),
have no tokens. Repeated rows each count. An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import fresh_dir, ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PAIRS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]))


def _byte_tokens(path: str) -> dict[bytes, int]:
    """The ids of a byte-level tokenizer by their bytes, without its special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in printed]  # these are written as the letters from U+0100 on
    byte = {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}


def _piece_bytes(processor, i: int) -> bytes:
    if processor.is_byte(i):
        return bytes([int(processor.id_to_piece(i)[3:-1], 16)])
    return b"" if processor.is_control(i) or processor.is_unknown(i) else processor.id_to_piece(i).replace("▁", " ").encode()


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the B id with the bytes of each A id (-1: none).

    A's ids have to be in the order of its merges.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        ranks = _byte_tokens(byte_file)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for own, i in ranks.items():
            self.a_bytes[i] = own
        self.b_bytes = [_piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        # A piece is preferred to the single byte that it may equal.
        of_bytes = {own: i for i, own in sorted(enumerate(self.b_bytes), key=lambda x: -self.b.is_byte(x[0])) if own}
        self.same = np.array([of_bytes.get(own, -1) for own in self.a_bytes])
        self.sizes = [np.fromiter(map(len, own), np.int64, len(own)) for own in (self.a_bytes, self.b_bytes)]
        self.written = [f"{i}{end}" for own, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for i in range(len(own)) for end in ends]

    def encode(self, docs: list[bytes]) -> tuple[list[int], list[list[int]], list[list[int]]]:
        """The texts that both tokenizers give back, and their ids in each."""
        some = [k for k, doc in enumerate(docs) if doc]
        own = [docs[k].decode("utf-8", "replace") for k in some]
        kept = []
        for k, text, b in zip(some, own, self.b.encode(own, num_threads=1) if own else []):
            whole = b" " + docs[k]
            a = self.a.encode_ordinary(" " + text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == whole == b"".join(map(self.a_bytes.__getitem__, a)):
                kept.append((k, a, b))
        return tuple(map(list, zip(*kept))) if kept else ([], [], [])


def align_tokens(aligner: Aligner, a_docs: list[list[int]], b_docs: list[list[int]]) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and the digest of the groups of each text; the linked ids of all texts; which links are of equal bytes."""
    counts = [np.fromiter(map(len, docs), np.int64, len(docs)) for docs in (a_docs, b_docs)]
    ids = [np.fromiter((i for doc in docs for i in doc), np.int64, n.sum()) for docs, n in zip((a_docs, b_docs), counts)]
    # The texts stand end to end; both tokenizers cover the same bytes, so each text ends a group.
    ends = [np.cumsum(size[own]) for size, own in zip(aligner.sizes, ids)]
    last = []
    for own, other in (ends, reversed(ends)):
        mark = np.zeros(own[-1] + 1 if len(own) else 1, bool)
        mark[other] = True
        last.append(mark[own])
    at = [np.flatnonzero(x) for x in last]
    linked = [own[x] for own, x in zip(ids, at)]
    single = (np.diff(at[0], prepend=-1) == 1) & (np.diff(at[1], prepend=-1) == 1)
    equal = single & (aligner.same[linked[0]] == linked[1])

    # Groups written one after the other: the A tokens of each, then its B tokens.
    group = [np.cumsum(x) - x for x in last]
    place_a = np.arange(len(ids[0])) + np.concatenate([[0], at[1] + 1])[group[0]]
    place_b = np.arange(len(ids[1])) + at[0][group[1]] + 1
    written = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    written[place_a] = 2 * ids[0] + last[0]
    written[place_b] = 2 * (len(aligner.a_bytes) + ids[1]) + last[1]
    bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
    digests = [hashlib.sha256("".join(map(aligner.written.__getitem__, written[a:b].tolist()))[:-1].encode()).hexdigest()
               for a, b in zip(bounds, bounds[1:])]
    groups = np.diff(np.searchsorted(at[0], np.concatenate([[0], np.cumsum(counts[0])])))
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "n_links": groups, "groups_sha256": digests}, *linked, equal


_aligner = lru_cache(1)(Aligner)


def _align(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its links, then one with the task's counts of links."""
    aligner, row_type = _aligner(*map(SparkFiles.get, files)), None
    same, keys, totals = np.zeros(len(aligner.a_bytes), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = ["row", *_COUNTS, "groups_sha256", "links", "same", "pairs"]
    width = len(aligner.b_bytes)
    for batch in batches:
        at, row_type = 0, batch.column("row").type
        for piece in texts.slices(batch.column("text")):
            kept, a_docs, b_docs = aligner.encode(piece)
            found, a, b, equal = align_tokens(aligner, a_docs, b_docs)
            same += np.bincount(a[equal], minlength=len(same))
            pair = a * width + b
            new, n = np.unique(pair[~equal], return_counts=True)
            both, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
            keys, totals = both, np.bincount(where, np.concatenate([totals, n]), len(both)).astype(np.int64)
            columns = {c: np.zeros(len(piece), np.int64) for c in _COUNTS}
            for c in _COUNTS:
                columns[c][kept] = found[c]
            digests, links = [""] * len(piece), [b""] * len(piece)
            cuts = np.concatenate([[0], np.cumsum(found["n_links"])]).tolist()
            small = pair.astype("<u4" if len(same) * width < 1 << 32 else "<u8")
            for k, low, high, digest in zip(kept, cuts, cuts[1:], found["groups_sha256"]):
                digests[k], links[k] = digest, small[low:high].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(at, len(piece)), *(pa.array(columns[c]) for c in _COUNTS), pa.array(digests), pa.array(links, pa.binary()),
                 pa.nulls(len(piece), pa.list_(pa.int64())), pa.nulls(len(piece), _PAIRS)], names)
            at += len(piece)
    if row_type is not None:
        pairs = [{"a": k // width, "b": k % width, "n": n} for k, n in zip(keys.tolist(), totals.tolist())]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, row_type), *(pa.nulls(1, pa.int64()) for _ in _COUNTS), pa.nulls(1, pa.string()),
                                          pa.nulls(1, pa.binary()), pa.array([same.tolist()]), pa.array([pairs], _PAIRS)], names)


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Replace each text's links by how many are their B id's most frequent, and by the sum of their counts."""
    keys, counts, best, kind = shared.value
    for batch in batches:
        links = [np.frombuffer(x, kind) for x in batch.column("links").to_pylist()]
        n = np.fromiter(map(len, links), np.int64, len(links))
        at = np.searchsorted(keys, np.concatenate([np.zeros(0, kind), *links]).astype(np.int64))
        bounds = np.concatenate([[0], np.cumsum(n)])
        sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, counts)]
        rest = [c for c in batch.schema.names if c != "links"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *(pa.array(s[bounds[1:]] - s[bounds[:-1]]) for s in sums)],
                                         [*rest, "n_best", "count_sum"])


def align(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> tuple[DataFrame, DataFrame]:
    """The alignment of each row's tokens, and how often each pair of ids is linked in all rows.

    The first table has the columns ``keep``, n_a, n_b, n_groups, n_links,
    groups_sha256, n_best and count_sum; the second a, b and n. The files are paths
    on the machine that runs the driver; Spark hands them to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    for path in (byte_file, piece_file):
        spark.sparkContext.addFile(path)
    out = fresh_dir(spark, "alignment")
    source = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.col(text).alias("text"))
    row = f"row {source.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS) + ", groups_sha256 string"
    files = (os.path.basename(byte_file), os.path.basename(piece_file))
    (source.mapInArrow(partial(_align, files=files), f"{row}, links binary, same array<long>, pairs array<struct<a:long,b:long,n:long>>")
     .write.parquet(f"{out}/texts"))
    found = spark.read.parquet(f"{out}/texts")

    aligner = _aligner(byte_file, piece_file)
    equal = found.where("same IS NOT NULL").select(F.posexplode("same").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n"))
    b_of = spark.createDataFrame([(a, b) for a, b in enumerate(aligner.same.tolist()) if b >= 0], "a long, b long")
    other = found.where("pairs IS NOT NULL").select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("n"))
    equal.join(F.broadcast(b_of), "a").select(F.col("a").cast("long"), "b", "n").union(other).write.parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")

    counted = pairs.toPandas()  # no more rows than the vocabularies have bytes
    width = len(aligner.b_bytes)
    keys = (counted["a"] * width + counted["b"]).to_numpy(np.int64)
    order = np.argsort(keys)
    best = (counted["n"] == counted.groupby("b")["n"].transform("max")).to_numpy(bool)
    kind = "<u4" if len(aligner.a_bytes) * width < 1 << 32 else "<u8"
    shared = spark.sparkContext.broadcast((keys[order], counted["n"].to_numpy(np.int64)[order], best[order], kind))
    texts_of = found.where("links IS NOT NULL").select("row", *_COUNTS, "groups_sha256", "links")
    scored = texts_of.mapInArrow(partial(_score, shared=shared), f"{row}, n_best long, count_sum long")
    return scored.select(*(F.col(f"row.{c}") for c in keep), *_COUNTS, "groups_sha256", "n_best", "count_sum"), pairs


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers in the folder TOKENIZER_DIR align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    found, _ = align(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/{BYTE_FILE}", f"{folder}/{PIECE_FILE}")
    return found.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
