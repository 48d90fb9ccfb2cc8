"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over characters, with three
characters of context. The probabilities lie in arrays sorted by the hash of the
n-gram, one column per language. A text goes to the language with the lowest
cross-entropy per character; it is rejected when even that one is higher than
nearly all texts of that language show.

Models are fitted on whole texts of a bounded sample: about ``sample_chars``
characters per language, chosen by a hash of the row's id. The sample bounds the
number of n-grams, and so the size of the model that tasks receive.

Letters are lower-cased, and each run of other characters counts as one space.
A null text or one without letters gets ``und`` with score 0. Equal texts get
equal results. An empty table gives an empty result; without labelled rows every
text gets ``und``. Further columns of the input don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.session import ship_package

ORDER = 4
UNKNOWN = "und"
SAMPLE_CHARS = 6_000_000
#: Share of texts of the language that the rejection threshold lets pass, before the margin.
ACCEPTED_SHARE = 0.999
MARGIN = 3.0
#: Bytes of text that are scored at once; each takes about a hundred bytes of memory.
SLICE_BYTES = 1 << 18
RESULT = "lang string, score double, accepted boolean"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter in 16 bits, or a space.

    Letters beyond 16 bits are folded into the private use area, which holds none.
    """
    table = np.full(0x110000, 32, np.uint64)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            code = ord(low if len(low) == 1 else chr(c))
            table[c] = code if code < 0x10000 else 0xE000 + code % 0x1900
    return table


def _characters(text: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of the texts, each text led by a space, and where each text starts."""
    joined = " " + "\0 ".join(t.decode("utf-8", "replace").replace("\0", " ") for t in text) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    chars = _letters()[points]
    end = points == 0
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | end[:-1]
    keep &= ~end
    starts = np.concatenate([[0], np.cumsum(keep)[np.flatnonzero(end)]])
    return chars[keep], starts


def _grams(chars: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each character, 16 bits for each of its characters."""
    out = chars.copy()
    for j in range(1, ORDER):
        out[j:] |= chars[:-j] << np.uint64(16 * j)
    return out


def _within(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Drop what an n-gram holds of the text before its own."""
    for j in range(min(ORDER - 1, len(grams))):
        at = starts[:-1][np.diff(starts) > j] + j
        grams[at] &= np.uint64((1 << (16 * (j + 1))) - 1)
    return grams


def _hash(grams: np.ndarray) -> np.ndarray:
    return texts.mix(grams)


@dataclass
class LanguageModels:
    """Sorted hash arrays by order, with log2 probabilities and back-off weights per language."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    log_back: list[np.ndarray] = field(default_factory=list)
    mean: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log2(self, grams: np.ndarray) -> np.ndarray:
        """log2 probability of each n-gram's last character in each language."""
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for k in range(ORDER, 0, -1):
            g = grams[left] & np.uint64((1 << (16 * k)) - 1)
            at, found = _find(self.keys[k - 1], _hash(g))
            out[left[found]] += self.log_p[k - 1][at[found]]
            left, g = left[~found], g[~found]
            if not len(left):
                return out
            at, found = _find(self.contexts[k - 1], _hash(g >> np.uint64(16)))
            out[left[found]] += self.log_back[k - 1][at[found]]
        out[left] += np.float32(-16)
        return out

    def entropies(self, text: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character in each language, and the number of characters, of each text."""
        chars, starts = _characters(text)
        scores = self.log2(_within(_grams(chars), starts))
        sums = np.add.reduceat(np.vstack([scores, np.zeros((1, len(self.languages)), np.float32)]),
                               starts[:-1], axis=0, dtype=np.float64)
        return -sums / np.diff(starts)[:, None], _letter_counts(chars, starts)


def _letter_counts(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(np.append(chars != 32, False).astype(np.int64), starts[:-1])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from each language's counts of the longest n-grams."""
    model = LanguageModels(sorted(counts))
    below: list[tuple[np.ndarray, np.ndarray]] = []
    by_order = []
    for k in range(ORDER, 0, -1):  # counts for the longest n-grams, numbers of distinct left neighbours below
        level = {}
        for lang, (grams, n) in counts.items():
            if k < ORDER:
                grams, n = np.unique(grams & np.uint64((1 << (16 * k)) - 1), return_counts=True)
            level[lang] = (grams, n.astype(np.float64))
        counts = level
        by_order.append(level)
    for k, level in enumerate(reversed(by_order), start=1):
        every = np.unique(np.concatenate([g for g, _ in level.values()]))
        contexts = np.unique(every >> np.uint64(16))
        log_p = np.zeros((len(every), len(level)))
        log_back = np.zeros((len(contexts), len(level)))
        context_of = np.searchsorted(contexts, every >> np.uint64(16))
        for j, lang in enumerate(model.languages):
            grams, n = level[lang]
            ones, twos = (n == 1).sum(), (n == 2).sum()
            discount = ones / (ones + 2 * twos) if ones else 0.5
            discount = min(max(discount, 0.1), 0.9)
            full = np.zeros(len(every))
            full[np.searchsorted(every, grams)] = n
            total = np.bincount(context_of, full, len(contexts))
            kinds = np.bincount(context_of, full > 0, len(contexts))
            back = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if k == 1:
                lower = np.full(len(every), 2.0 ** -16)
            else:
                g, p = below[j]
                lower = p[np.searchsorted(g, every & np.uint64((1 << (16 * (k - 1))) - 1))]
            p = np.maximum(full - discount, 0) / np.maximum(total, 1)[context_of] + back[context_of] * lower
            log_p[:, j], log_back[:, j] = np.log2(p), np.log2(back)
            below[j:j + 1] = [(every, p)]
        for keys, values, out, rows in ((every, log_p, model.keys, model.log_p),
                                        (contexts, log_back, model.contexts, model.log_back)):
            h = _hash(keys)
            order = np.argsort(h)
            out.append(h[order])
            rows.append(values[order].astype(np.float32))
    return model


def _excess(entropy: np.ndarray, mean: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bits above the language's mean; short texts vary more, so theirs count less."""
    return (entropy - mean) * np.sqrt(np.minimum(letters, 400) / 400)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample_chars: int = SAMPLE_CHARS) -> LanguageModels:
    """Fit the models on rows with a label.

    Seven eighths of the sample give the n-gram counts, the rest the rejection
    thresholds. Rows with a null label or text are left out.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                       F.xxhash64(F.col(key).cast("string"), F.lit(17)).alias("h")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect() if r.n}
    if not sizes:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_chars / n))])
    sample = rows.where(F.pmod("h", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    part = F.pmod(F.shiftright("h", 24), F.lit(8))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column("lang").to_pylist(), object)
            for label in np.unique(labels):
                for piece in texts.slices(batch.column("text").filter(pa.array(labels == label))):
                    grams, n = np.unique(_within(*(lambda c, s: (_grams(c), s))(*_characters(piece))), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = (sample.where(part != 0).select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if not len(counted):
        counted = (sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    if not len(counted):
        return LanguageModels([])
    counts = {}
    for label, rows_of in counted.groupby("lang"):
        grams = rows_of["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        counts[label] = (grams[order], rows_of["n"].to_numpy()[order])
    model = _kneser_ney(counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column("lang").to_pylist(), 0
            for piece in texts.slices(batch.column("text"), SLICE_BYTES):
                bits, letters = shared.value.entropies(piece)
                lang = np.array([shared.value.languages.index(x) if x in shared.value.languages else -1 for x in labels[at:at + len(piece)]])
                own = np.flatnonzero((letters > 0) & (lang >= 0))
                yield pa.RecordBatch.from_arrays([pa.array(lang[own]), pa.array(bits[own, lang[own]]), pa.array(letters[own])],
                                                 ["lang", "bits", "n"])
                at += len(piece)

    seen = sample.where(part == 0).select("text", "lang").mapInArrow(measure, "lang long, bits double, n long").toArrow().to_pandas()
    size = len(model.languages)
    model.mean, model.limit = np.full(size, 4.0), np.full(size, np.inf)
    for j in range(size):
        own = seen[seen["lang"] == j]
        if len(own) >= 20:  # fewer texts say too little about the spread; nothing is rejected then
            model.mean[j] = own["bits"].median()
            over = _excess(own["bits"].to_numpy(), model.mean[j], own["n"].to_numpy())
            model.limit[j] = MARGIN * max(np.quantile(over, ACCEPTED_SHARE), 0.25)
    return model


def identify(spark: SparkSession, model: LanguageModels, text: Column) -> Column:
    """A struct column of lang, score and accepted for each text.

    ``score`` weighs the best language against the others over at most 50
    characters. ``accepted`` is false for texts without letters and for those
    that fit no language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for batch in batches:
            lang, score, accepted = [], [], []
            for piece in texts.slices(batch, SLICE_BYTES):
                if not m.languages:
                    lang += [UNKNOWN] * len(piece)
                    score += [0.0] * len(piece)
                    accepted += [False] * len(piece)
                    continue
                bits, letters = m.entropies(piece)
                best = bits.argmin(1)
                low = bits[np.arange(len(best)), best]
                odds = np.exp2((low[:, None] - bits) * np.minimum(letters, 50)[:, None]).sum(1)
                fits = _excess(low, m.mean[best], letters) <= m.limit[best]
                known = letters > 0
                lang += [m.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                score += np.where(known, 1 / odds, 0.0).tolist()
                accepted += (fits & known).tolist()
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return predict.asNondeterministic()(text)


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 4) == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(spark, model, F.col("text")).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), F.col("r.score").alias("score"), "r.accepted")
