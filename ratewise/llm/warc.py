"""Metadata and plain-text records derived from web responses.

Every WARC response record gives a metadata record, which lists the response's
headers and what its page says of itself, and, where the payload is text, a
conversion record with the plain text.  Both name the response they refer to and
keep its address and date, and carry digests of their own block and of the
payload they come from.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.rows import slices
from ratewise.session import ship_package

SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
          "content_type string, source_digest string, block_digest string, content_length long, block string")
_NAMES = [part.split()[0] for part in SCHEMA.split(", ")]

_BREAKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form", "h1",
           "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table",
           "td", "th", "tr", "ul"}
_HIDDEN = {"script", "style", "noscript", "template"}
# Python's codecs for other ends than web pages.
_NO_CHARSETS = {"idna", "punycode", "raw-unicode-escape", "undefined", "unicode-escape"}
_TITLE = re.compile(r"<title\b", re.IGNORECASE)


class PageText(HTMLParser):
    """Visible text, title, named metadata and links of a page.

    A title or template that is never closed ends at the next tag, so that the page
    behind it isn't lost.  ``broken`` tells that the parser gave up; what it found
    until then stays."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.title_parts: list[str] = []
        self.links: list[dict[str, str]] = []
        self.metas: list[dict[str, str]] = []
        self.hidden: str | None = None
        self.held: list[str] = []
        self.in_title = self.broken = False
        self._read(html)
        if self.in_title:
            # No title is closed in what follows.
            title, tag, rest = "".join(self.title_parts).partition("<")
            self.title_parts, self.in_title = [title], False
            self._read(_TITLE.sub("<b", tag + rest))
        if self.hidden == "template":
            self.parts += self.held

    def _read(self, html: str) -> None:
        self.reset()
        try:
            self.feed(html)
            self.close()
        except (AssertionError, ValueError, LookupError):
            self.broken = True

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![x[`` mean nothing in HTML and end at the next ``>``."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        values = {k: v or "" for k, v in attrs}
        if self.in_title:
            self.in_title = False
        if tag in _HIDDEN:
            self.hidden, self.held = tag, []
        elif tag == "title" and not self.title_parts:
            self.in_title = True
        elif tag == "meta":
            self.metas.append(values)
        if tag in _BREAKS:
            self.parts.append("\n")
        for name in ("href", "src"):
            if name in values:
                self.links.append({"path": f"{tag}@/{name}", "url": values[name]})

    def handle_endtag(self, tag):
        if tag == self.hidden:
            self.hidden = None
        elif tag == "title":
            self.in_title = False
        if tag in _BREAKS:
            self.parts.append("\n")

    def handle_data(self, data):
        if self.in_title:
            self.title_parts.append(data)
        elif not self.hidden:
            self.parts.append(data)
        else:
            self.held += [data, "\n"]

    @property
    def title(self) -> str:
        return " ".join("".join(self.title_parts).split())

    @property
    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self.parts).split("\n"))
        return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decoded(payload: bytes, content_type: str) -> str:
    """The payload by the charset its type names, or as UTF-8 where that is unknown
    or can't be used; wrong bytes are replaced."""
    charset = re.search(r"charset=[\"']?([\w.:-]+)", content_type)
    name = charset[1].lower().replace("_", "-") if charset else "utf-8"
    try:
        return payload.decode("utf-8" if name in _NO_CHARSETS else name, "replace")
    except (LookupError, ValueError):
        return payload.decode("utf-8", "replace")


def header_fields(headers: str | None) -> tuple[str, dict[str, str]]:
    """Status line and fields of an HTTP header block; repeated fields are
    joined by a comma, and lines that are no fields are left out."""
    status, *lines = (headers or "").replace("\r\n", "\n").split("\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon and name.strip():
            name = name.strip()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return status, fields


def derive(response: dict) -> list[tuple]:
    """The records that follow from one response."""
    payload = response["payload"] or b""
    source = digest(payload)
    status, fields = header_fields(response["headers"])
    kind = next((v for k, v in fields.items() if k.lower() == "content-type"), "text/html")
    text = decoded(payload, kind)
    about: dict = {"status": status, "headers": fields, "payload_digest": source, "payload_length": len(payload)}
    plain = text if kind.lower().startswith("text/") else None
    if "html" in kind.lower():
        page = PageText(text)
        about |= {"title": page.title, "metas": page.metas, "links": page.links} | ({"broken": True} if page.broken else {})
        plain = page.text
    blocks = [("metadata", "application/json", json.dumps(about, ensure_ascii=False, sort_keys=True))]
    if plain is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", plain))
    out = []
    for record_type, content_type, block in blocks:
        data = block.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_type} {response['record_id']}")
        out.append((f"<urn:uuid:{name}>", record_type, response["record_id"], response["target_uri"], response["date"],
                    content_type, source, digest(data), len(data), data.decode()))
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses(record_id, target_uri,
    date, headers, payload)``.

    ``headers`` is the HTTP header block and ``payload`` the body as bytes.  A
    payload of another kind than text gives a metadata record only, and no charset or
    markup, however odd, stops the job.  A null
    payload counts as empty, null headers as none (and the payload as HTML);
    null addresses, dates and ids stay null.  Repeated responses give repeated
    records with equal ids.  Other columns are ignored."""
    ship_package(responses.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = [record for response in batch.to_pylist() for record in derive(response)]
            yield pa.RecordBatch.from_arrays([
                pa.array(column, pa.int64() if name == "content_length" else pa.string())
                for name, column in zip(_NAMES, zip(*rows))], names=_NAMES)

    return responses.select(
        F.col("record_id").cast("string"), F.col("target_uri").cast("string"), F.col("date").cast("string"),
        F.col("headers").cast("string"), F.col("payload").cast("binary")).mapInArrow(convert, SCHEMA)


def write_warc(records: DataFrame, path: str) -> str:
    """Write derived records as gzip-compressed WARC 1.1 files below ``path``.  The
    extension field ``WARC-Source-Digest`` is the digest of the response's payload."""
    field = lambda name, column: F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(column).cast("string")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", "record_type"), field("WARC-Record-ID", "record_id"),
        field("WARC-Refers-To", "refers_to"), field("WARC-Target-URI", "target_uri"), field("WARC-Date", "date"),
        field("WARC-Block-Digest", "block_digest"), field("WARC-Source-Digest", "source_digest"), field("Content-Type", "content_type"),
        field("Content-Length", "content_length"))
    (records.select(F.concat(head, F.lit("\r\n\r\n"), F.col("block")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
    return path
