"""Quality rules on repetition within a text.

Rolling hashes over whole slices of texts give the n-grams of several lengths.
For each length, the rule measures the share of the text's word characters that
lie in n-grams seen earlier in the text; another rule does so for repeated lines.
A text fails if any share is above its limit, if more than half of its words lie
in repeated three-word windows, or if it has too few words.

Words are runs of anything but ASCII white space. A null text has none and
fails. Repeated rows each get the same result, and an empty table gives an empty
result. Further columns of the input don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import ship_package

MIN_WORDS = 50
#: Largest share of word characters in repeated n-grams, by n. A header that a short text repeats as its footer passes.
NGRAM_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
LINE_LIMIT = 0.30
SYMBOLS = b"#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("ngram_share", "line_share")
RESULT = ", ".join([*(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in _SHARES), "base_failed boolean", "kept boolean"])


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of these occurred earlier."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        again = twice[at] == keys
        where = np.flatnonzero(again)
        _, first = np.unique(keys[where], return_index=True)
        later[where] = True
        later[where[first]] = False
    return again, later


def _covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Words that lie in one of the windows of ``width`` words."""
    edge = np.zeros(n_words + width + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge)[:n_words] > 0


def measure(docs: list[bytes]) -> dict[str, np.ndarray]:
    """Counts and shares of each text, and whether it passes."""
    part = texts.Slice(docs)
    n, data, doc = len(docs), part.data, part.word_doc()
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = chars[part.word_end] - chars[part.word_start]
    out = {"n_words": np.diff(part.first_word), "word_chars": np.bincount(doc, word_chars, n).astype(np.int64)}
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    out["n_symbols"] = np.add.reduceat(symbol, part.doc_start, dtype=np.int64)

    line_end = np.flatnonzero(data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    first = np.searchsorted(part.word_start, line_start)
    worded = np.diff(np.append(first, len(part.word_start))) > 0
    line_start, line_end = line_start[worded], line_end[worded]
    line_doc = np.searchsorted(part.doc_end, line_start)
    own = texts.mix(np.arange(n, dtype=np.uint64) + np.uint64(0xA0761D6478BD642F))  # far from the hashes of short lines
    _, later = _repeated(part.hashes(line_start, line_end) + own[line_doc])
    out["n_dup_lines"] = np.bincount(line_doc, later, n).astype(np.int64)
    total = np.maximum(out["word_chars"], 1)
    line_word_chars = np.concatenate([[0], np.cumsum(word_chars)])
    in_line = (line_word_chars[np.searchsorted(part.word_start, line_end)] - line_word_chars[np.searchsorted(part.word_start, line_start)])
    out["line_share"] = np.bincount(line_doc, in_line * later, n) / total

    words = part.word_hashes()
    worst = np.zeros(n)
    for width in (3, *NGRAM_LIMITS):
        grams = texts.windows(words, width)
        within = np.flatnonzero(doc[:len(grams)] == doc[width - 1:])
        again, later = _repeated(grams[within] + own[doc[within]])
        if width == 3:
            out["n_repeat_words"] = np.bincount(doc, _covered(within[again], 3, len(words)), n).astype(np.int64)
        else:
            share = np.bincount(doc, word_chars * _covered(within[later], width, len(words)), n) / total
            worst = np.maximum(worst, share / NGRAM_LIMITS[width])
    out["ngram_share"] = worst
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
    out["kept"] = ~out["base_failed"] & (worst <= 1) & (out["line_share"] <= LINE_LIMIT)
    return out


def repetition(spark: SparkSession, text: Column) -> Column:
    """A struct column of the counts and shares of each text, ``base_failed`` and ``kept``.

    ``ngram_share`` is the largest share of characters in repeated n-grams,
    divided by the limit for its length.
    """
    ship_package(spark)

    @F.arrow_udf(RESULT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [c.split()[0] for c in RESULT.split(", ")]
        kinds = pa.struct([(c, pa.int64() if k == "long" else pa.float64() if k == "double" else pa.bool_())
                           for c, k in map(str.split, RESULT.split(", "))])
        for batch in batches:
            parts = [measure(piece) for piece in texts.slices(batch)]
            columns = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], kinds.field(c).type) for c in names]
            yield pa.StructArray.from_arrays(columns, names)

    return run.asNondeterministic()(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (docs.select("doc_id", repetition(spark, F.col("text")).alias("r"))
            .select("doc_id", *(f"r.{c}" for c in _COUNTS), "r.base_failed", "r.kept", *(f"r.{c}" for c in _SHARES)))
