"""Personal data in texts, found by weak supervision.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by
their patterns and always count. Looser candidates (addresses written as
``name (at) host (dot) net``, phone numbers without a country code, card numbers
of other lengths, IPv6 addresses) are decided by a classifier that needs no
labels: a pattern, a gazetteer and a context labeler each vote on every
candidate or abstain; expectation-maximisation over the counts of all vote
patterns estimates how reliable each labeler is and how likely each candidate
is real; a logistic regression on the votes and the candidate's surroundings is
then trained on these probabilities and gives the final decision.

All texts are read once. Votes and features take few values, so only counts of
their combinations reach the driver. A null text counts as empty. Repeated rows
each get the same result, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import spans as S
from marquee.session import fresh_dir, ship_package

KINDS = ("email", "ip", "card", "phone")
#: A candidate counts from this probability on.
ACCEPT = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .()-]{5,}")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED_HOST = re.compile(r"[(\[] ?at ?[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]++)+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_OTHER_CARD = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){12,14}(?![0-9A-Za-z])")
_IPV6 = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![0-9A-Za-z:])")

#: Ends of host names that are in wide use.
DOMAINS = frozenset("com org net edu gov mil int info biz io co us uk de fr es it nl eu ca au ch at be se no dk fi pl pt br mx jp cn in".split())
#: First digits of card numbers by issuer.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65", "30", "36", "38", "35")
#: Words that speak for a kind when they stand shortly before it.
CUES = {"email": "mail email e-mail contact write reach address", "ip": "ip host server address client login from",
        "card": "card visa mastercard amex credit payment pay", "phone": "phone tel telephone call fax mobile cell contact"}
#: Words that speak against any kind.
COUNTER_CUES = "isbn issn page pages version order item no number figure table total".split()
_WORD = re.compile(r"[A-Za-z-]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def well_formed(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind's pattern that pass its check, by kind and start."""
    emails, ips, cards, phones = [], [], [], []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            emails.append(("email", start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for region in _NUMBERS.finditer(text):
        a, b = region.span()
        for m in _IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups()):
                ips.append(("ip", *m.span()))
        for m in _CARD.finditer(text, a, b):
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                cards.append(("card", *m.span()))
    at = text.find("+")
    while at >= 0:
        m = _PHONE.match(text, at)
        if m and 8 <= len(_digits(m[0])) <= 15:
            phones.append(("phone", *m.span()))
        at = text.find("+", m.end() if m else at + 1)
    return emails + ips + cards + phones


def loose(text: str) -> Iterator[tuple[str, int, int]]:
    """Candidates that only may be personal data."""
    if "(at" in text or "[at" in text or "( at" in text or "[ at" in text:
        free = 0
        for host in _SPELLED_HOST.finditer(text):
            end = start = host.start() - (text[host.start() - 1:host.start()] == " ")
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < end:
                yield "email", start, host.end()
            free = host.end()
    for region in _NUMBERS.finditer(text):
        a, b = max(region.start() - 1, 0), region.end()
        yield from (("phone", *m.span()) for m in _LOCAL_PHONE.finditer(text, a, b))
        yield from (("card", *m.span()) for m in _OTHER_CARD.finditer(text, a, b))
    if text.count(":") >= 7:
        yield from (("ip", *m.span()) for m in _IPV6.finditer(text))


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> list[int]:
    """The labelers' votes (1 yes, -1 no, 0 abstains): pattern, gazetteer, context; then two features."""
    found, digits = text[start:end], _digits(text[start:end])
    if kind == "card":
        pattern = 1 if luhn(digits) else -1
        gazetteer = 1 if digits.startswith(ISSUERS) else -1
    elif kind == "email":
        pattern = 1 if strict else 0
        gazetteer = 1 if re.split(r"[^A-Za-z0-9-]+", found.rstrip(")]"))[-1].lower() in DOMAINS else -1
    elif kind == "ip":
        pattern = 1
        gazetteer = -1 if digits.startswith("0") or set(digits) <= {"0", "1"} else 1
    else:
        pattern = 1 if strict or len(digits) == 10 and digits[0] not in "01" else -1
        gazetteer = 1 if found[0] == "+" and digits[0] != "0" else 0
    before = [w.lower() for w in _WORD.findall(text[max(start - 40, 0):start])[-4:]]
    cue = any(w in CUES[kind].split() for w in before)
    context = 1 if cue else -1 if any(w in COUNTER_CUES for w in before) else 0
    apart = int((start == 0 or text[start - 1] in " \n\t(<:") and (end == len(text) or text[end] in " \n\t.,;)>"))
    return [pattern, gazetteer, context, apart, int(strict)]


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that candidates with each vote pattern are real, by expectation-maximisation.

    ``patterns`` has a row of votes for each pattern. Labelers err independently
    given the truth; their rates start from voting right in four of five cases.
    """
    n = patterns.shape[1]
    rate = np.array([[[0.2, 0.3, 0.5][v + 1] if truth else [0.5, 0.3, 0.2][v + 1] for v in (-1, 0, 1)] for truth in (0, 1) for _ in range(n)])
    rate, prior = rate.reshape(2, n, 3), 0.5
    real = np.full(len(patterns), 0.5)
    for _ in range(steps):
        like = np.stack([np.prod(rate[t, np.arange(n), patterns + 1], axis=1) for t in (0, 1)]) * np.array([[1 - prior], [prior]])
        new = like[1] / like.sum(0)
        done = np.abs(new - real).max() < 1e-9
        real = new
        prior = (real @ counts + 1) / (counts.sum() + 2)
        for t, weight in enumerate((counts * (1 - real), counts * real)):
            for v in range(3):
                # The starting rates stay as ten pseudo-counts, so that the two truths keep their meaning.
                first = [0.2, 0.3, 0.5][v] if t else [0.5, 0.3, 0.2][v]
                rate[t, :, v] = (weight @ (patterns == v - 1) + 10 * first) / (weight.sum() + 10)
        if done:
            break
    return real


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression on soft targets, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (target - p)) - weights
        curve = (features * (counts * p * (1 - p))[:, None]).T @ features + np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _features(rows: np.ndarray) -> np.ndarray:
    """One column for each value of each labeler, then the surroundings."""
    return np.column_stack([*(rows[:, j] == v for j, v in product(range(3), (-1, 1))), rows[:, 3], np.ones(len(rows))]).astype(float)


def _decide(counted: list) -> dict[tuple[str, str], float]:
    """The classifier's probability for each kind and combination of votes and features."""
    out = {}
    for kind in KINDS:
        own = [r for r in counted if r["kind"] == kind]
        if own:
            rows = np.array([[int(v) for v in r["votes"].split()] for r in own])
            counts = np.array([r["count"] for r in own], float)
            x = _features(rows)
            weights = train_classifier(x, estimate_reliability(rows[:, :3], counts), counts)
            out |= {(kind, r["votes"]): float(p) for r, p in zip(own, 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))}
    return out


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            strict = well_formed(text)
            found = [{"kind": k, "start": a, "end": b, "strict": True, "votes": " ".join(map(str, votes(text, k, a, b, True)))}
                     for k, a, b in strict]
            taken = S.Taken((a, b) for _, a, b in strict)
            for k, a, b in loose(text):
                if taken.take(a, b):
                    found.append({"kind": k, "start": a, "end": b, "strict": False, "votes": " ".join(map(str, votes(text, k, a, b, False)))})
            out.append(found)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()), ("votes", pa.string())])))], ["row", "found"])


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), accept: float = ACCEPT) -> DataFrame:
    """For each row the columns ``keep`` and ``spans``: an array of kind, start, end, strict and probability.

    ``strict`` marks well-formed spans, which always stay. Spans are ordered by
    kind (email, ip, card, phone), then by start.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    out = fresh_dir(spark, "personal-data")
    found_type = "array<struct<kind:string,start:long,end:long,strict:boolean,votes:string>>"
    source.mapInArrow(_find, f"row {source.schema['row'].dataType.simpleString()}, found {found_type}").write.parquet(out)
    found = spark.read.parquet(out)
    counted = found.select(F.explode("found").alias("f")).groupBy("f.kind", "f.votes").count().collect()
    decided = _decide(counted)
    pairs = [x for (kind, v), p in decided.items() for x in (F.lit(f"{kind} {v}"), F.lit(p))]
    probability = F.create_map(*pairs) if pairs else F.lit(None).cast("map<string,double>")
    rank = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    scored = F.transform("found", lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["strict"].alias("strict"), probability[F.concat_ws(" ", s["kind"], s["votes"])].alias("probability")))
    kept = F.array_sort(F.filter(scored, lambda s: s["strict"] | (s["probability"] >= accept)))
    return found.select("row.*", kept.alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a digest of the well-formed spans of every document, and all its spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [S.count_column(strict, k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(S.joined_column(strict), 256).alias("base_sha256"), S.joined_column(F.col("spans")).alias("spans"))
