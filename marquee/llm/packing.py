"""Packing of token sequences into windows of fixed length.

Each task tokenizes its documents and places them, in order, into a fixed number
of open windows: a document goes into the window that it fills best. When none
has room for it, the fullest window is topped up with the document's beginning
and emitted, and the rest is placed again, so no emitted window needs padding.
Documents longer than a window fill whole windows first.

At the end a task strings its open windows together, emits those that come out
full, and leaves less than one window. These leftovers of all tasks are then
merged by their running total, which takes one small row for each task. The very
last tokens form sequences whose lengths are powers of two.

A null or empty text still has the end token. Repeated rows are packed each. An
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import fresh_dir, ship_package

WINDOW = 2048
OPEN_WINDOWS = 16
END_TOKEN = 1
CACHED_WORDS = 600_000
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECE = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
          ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
_PIECE_SQL = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n, _ in _PIECE)


#: A Latin word with punctuation after it; the apostrophe starts tokens of its own kind.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write the bytes that don't print as the letters from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    The tokenizer never merges over white space, so each word is encoded once
    and then looked up. Plain Latin words go straight to the tokenizer's merges,
    letters and punctuation apart, if trials show that this gives the same ids.
    Full tables of words are emptied. Special tokens written out in a text get
    their own ids.
    """

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.cached = Tokenizer.from_file(path), cached
        self.model = self.tokenizer.model
        self.ids: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}
        trials = ["Word", "\u00c9t\u00e9,", "a###", "Stra\u00dfe...", "(|", "\u00c0-", "xqzvk$%"]
        self.plain = all(self._plain(w) == self._full(w) for w in trials)

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = self.parts[part] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(letters))
        return ids

    def _plain(self, word: str) -> bytes | None:
        found = _PLAIN_WORD.fullmatch(word)
        return self._part(found[1].lower()) + self._part(found[2]) if found else None

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        ids = self._plain(text) if self.plain else None
        return self._full(text) if ids is None else ids

    def encode(self, docs: list[bytes]) -> Iterator[bytes]:
        for doc in docs:
            words = doc.split()
            try:
                yield b"".join(map(self.ids.__getitem__, words))
            except KeyError:
                if len(self.ids) > self.cached:
                    self.ids = {}
                if len(self.parts) > self.cached:
                    self.parts = {"": b""}
                for w in set(words).difference(self.ids):
                    self.ids[w] = self._word(w)
                yield b"".join(map(self.ids.__getitem__, words))


class Packer:
    """Open windows of one task. Pieces are (document, start, ids, tokens of the document)."""

    def __init__(self, window: int, open_windows: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[list] = [[] for _ in range(open_windows)]
        self.room = [window] * open_windows
        self.out: list[tuple] = []

    def _emit(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.out.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, self.sequence, offset, None))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self._emit([(doc, start, ids[4 * start:4 * (start + self.window)], total)])
            start += self.window
        while start < total:
            left = total - start
            fits = [r for r in self.room if r >= left]
            k = self.room.index(min(fits) if fits else min(self.room))
            take = min(left, self.room[k])
            self.open[k].append((doc, start, ids[4 * start:4 * (start + take)], total))
            self.room[k] -= take
            start += take
            if not self.room[k]:
                self._emit(self.open[k])
                self.open[k], self.room[k] = [], self.window

    def finish(self) -> None:
        """Merge the open windows; what doesn't fill one is left with its ids and no sequence."""
        pieces = [p for own in self.open for p in own]
        self.open, self.room = [[]], [self.window]
        for doc, first, ids, total in pieces:
            at = 0
            while at < len(ids) // 4:
                take = min(len(ids) // 4 - at, self.room[0])
                self.open[0].append((doc, first + at, ids[4 * at:4 * (at + take)], total))
                self.room[0] -= take
                at += take
                if not self.room[0]:
                    self._emit(self.open[0])
                    self.open, self.room = [[]], [self.window]
        offset = 0
        for doc, start, ids, total in self.open[0]:
            self.out.append((doc, start, len(ids) // 4, 0, total, None, offset, ids))
            offset += len(ids) // 4


def _batch(out: list[tuple], row_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*out)) if out else [[]] * 8
    return pa.RecordBatch.from_arrays([pa.array(columns[0], row_type), *(pa.array(c, t) for c, (_, t) in zip(columns[1:], _PIECE))],
                                      ["row", *(n for n, _ in _PIECE)])


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, open_windows: int) -> Iterator[pa.RecordBatch]:
    encoder = WordTokenizer(SparkFiles.get(tokenizer))
    packer = Packer(window, open_windows, TaskContext.get().partitionId() << 40)
    end, row_type = np.array([END_TOKEN], "<u4").tobytes(), None
    for batch in batches:
        rows, row_type = iter(batch.column("row").to_pylist()), batch.column("row").type
        for piece in texts.slices(batch.column("text")):
            for ids in encoder.encode(piece):
                packer.add(next(rows), ids + end)
            yield _batch(packer.out, row_type)
            packer.out = []
    if row_type is not None:
        packer.finish()
        yield _batch(packer.out, row_type)


def _merge(batches: Iterator[pa.RecordBatch], window: int, total: int, first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Cut leftovers where the running total of all leftovers ends a sequence."""
    full = total // window * window
    ends, sizes = full, []
    for bit in range(window.bit_length() - 1, -1, -1):
        if (total - full) >> bit & 1:
            sizes.append((ends, ends + (1 << bit)))
            ends += 1 << bit
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            at, ids = row["place"], row["ids"]
            start, done = row["start"], 0
            while done < row["length"]:
                if at < full:
                    number, low, high = at // window, at // window * window, (at // window + 1) * window
                else:
                    number, (low, high) = next((full // window + i, s) for i, s in enumerate(sizes) if s[0] <= at < s[1])
                take = min(row["length"] - done, high - at)
                own = ids[4 * done:4 * (done + take)]
                out.append((row["row"], start + done, take, zlib.crc32(own), row["doc_tokens"], first_sequence + number, at - low, None))
                at += take
                done += take
        yield _batch(out, batch.column("row").type)


def pack(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
         window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row for each piece of a document: the columns ``keep``, then start, length,
    ids_crc32, doc_tokens, sequence_id and offset.

    ``tokenizer`` is the path of a tokenizer file on the machine that runs the
    driver; Spark hands it to the tasks. ``window`` is a power of two.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer)
    out = fresh_dir(spark, "packing")
    source = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, {_PIECE_SQL}"
    run = partial(_pack, tokenizer=os.path.basename(tokenizer), window=window, open_windows=open_windows)
    source.mapInArrow(run, schema).withColumn("task", F.spark_partition_id()).write.parquet(out)
    pieces = spark.read.parquet(out)
    columns = ["row.*", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    left = pieces.where("sequence_id IS NULL")
    sizes = left.groupBy("task").agg(F.sum("length").alias("size"))
    before = sizes.select("task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("before"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    merged = (left.join(before, "task").withColumn("place", F.col("before") + F.col("offset"))
              .select("row", "start", "length", "doc_tokens", "ids", "place")
              .mapInArrow(partial(_merge, window=window, total=total, first_sequence=1 << 62), schema))
    return pieces.where("sequence_id IS NOT NULL").select(*columns).union(merged.select(*columns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences, with the tokenizer in the folder TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
