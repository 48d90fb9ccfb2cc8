"""Derived records of web archives (WARC): metadata and plain text of responses.

Each response record gives two new records that refer to it: a metadata record
with the source's HTTP headers, its payload digest, the page's title and its
links, and a conversion record with the page's plain text. Record ids are
derived from the source's id, so a repeated run gives the same records.

A null or empty payload gives an empty conversion; null headers count as none.
Repeated responses each give their records. An empty table gives an empty
result. Further columns of the input don't matter.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import ship_package

_OPEN = re.compile(r"<(/?[a-zA-Z][a-zA-Z0-9]*|[!?])")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_HREF = re.compile(r"""(?<![\w-])href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: The ends of elements whose content isn't markup.
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("title", "script", "style", "template", "noscript")}
_SPACE = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
#: Elements that stay within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())

FIELDS = ("record_id", "warc_type", "refers_to", "target_uri", "date", "content_type", "source_digest", "block_digest", "block")


def tags(page: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and lower-case name of each tag and comment, from left to right.

    Scripts and the like are one tag, up to their closing tag or the end of the page; so is
    a title that is closed. Once quotes don't pair up, tags end at the next ``>``. Each of
    these searches fails once at most, so malformed pages take linear time too.
    """
    at, quotes, unclosed = 0, True, set()
    while m := _OPEN.search(page, at):
        name = m[1].lower()
        if page.startswith("<!--", m.start()):
            end = page.find("-->", m.end())
            end = len(page) if end < 0 else end + 3
        else:
            rest = _REST.match(page, m.end()) if quotes else None
            quotes = rest is not None
            end = rest.end() if rest else page.find(">", m.end()) + 1
            if not end:
                return
            if name in _CLOSING and name not in unclosed:
                close = _CLOSING[name].search(page, end)
                if close or name != "title":
                    end = close.end() if close else len(page)
                else:
                    unclosed.add(name)
                    name = ""
            elif name in unclosed:
                name = ""
        yield m.start(), end, name
        at = end


def read_page(page: str) -> tuple[str, list[str], str]:
    """Title, links and text of a page: the text a reader sees, one line for each block, without the title."""
    page, title, links, text, at = page.replace("\r", ""), "", {}, [], 0
    for start, end, name in tags(page):
        text.append(page[at:start].replace("\n", " "))
        at = end
        if name == "title":
            title = title or page[page.index(">", start) + 1:page.rindex("<", start, end)]
        elif name == "a" and (m := _HREF.search(page, start, end)):
            links[_one_line(html.unescape(m[1] or m[2] or m[3] or ""))] = None
        text.append(" " if name in _CLOSING or page.startswith("<!--", start) else "" if name.strip("/") in INLINE else "\n")
    text = "".join([*text, page[at:].replace("\n", " ")])
    return _one_line(html.unescape(title)), [x for x in links if x], _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def _one_line(text: str) -> str:
    return " ".join(text.split())


def digest(block: bytes) -> str:
    """A digest as web archives label it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derive(record_id: str, uri: str, date: str, headers: str | None, payload: str | None, source_digest: str | None) -> list[tuple]:
    """The metadata and the conversion record of one response, with the values of ``FIELDS``."""
    payload = payload or ""
    source_digest = source_digest or digest(payload.encode("utf-8", "replace"))
    title, links, text = read_page(payload)
    lines = [f"source-payload-digest: {source_digest}", *(f"source-header: {h.strip()}" for h in (headers or "").splitlines() if h.strip())]
    lines += [f"title: {title}"] * bool(title) + [f"outlink: {x}" for x in links]
    out = []
    for kind, content_type, block in (("metadata", "application/warc-fields", "".join(f"{x}\r\n" for x in lines)),
                                      ("conversion", "text/plain; charset=utf-8", text)):
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>"
        out.append((own, kind, record_id, uri, date, content_type, source_digest, digest(block.encode("utf-8", "replace")), block))
    return out


def derived_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows for each response: the columns ``keep``, then ``FIELDS``, all strings.

    ``responses`` has record_id, target_uri, date, http_headers, payload and
    payload_digest (computed where it is null).
    """
    ship_package(responses.sparkSession)
    columns = ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")
    source = responses.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                records = [r for values in zip(*(part.column(c).to_pylist() for c in columns)) for r in derive(*values)]
                rows = part.column("row").take(pa.array([i // 2 for i in range(len(records))]))
                yield pa.RecordBatch.from_arrays([rows, *(pa.array(v, pa.string()) for v in zip(*records))], ["row", *FIELDS])

    schema = f"row {source.schema['row'].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in FIELDS)
    return source.mapInArrow(run, schema).select(*(F.col(f"row.{c}") for c in keep), *FIELDS)


def serialized(records: DataFrame) -> Column:
    """A record as it stands in a WARC file, up to its last line break."""
    fields = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"),
              ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type")]
    head = F.concat(F.lit("WARC/1.1\r\n"), *[F.concat(F.lit(f"{name}: "), F.coalesce(records[c], F.lit("")), F.lit("\r\n")) for name, c in fields])
    return F.concat(head, F.lit("Content-Length: "), F.octet_length(records["block"]).cast("string"), F.lit("\r\n\r\n"), records["block"], F.lit("\r\n"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    records.select(serialized(records).alias("record")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)
