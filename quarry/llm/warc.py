"""Derive WARC metadata and plain-text conversion records from stored responses."""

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
from pyspark.sql.pandas.types import to_arrow_type

# Every pattern reads a page once, also where a tag or comment is never closed.
_HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)")
_BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>")
_TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
_TITLE = re.compile(r"(?is)<title\b[^<>]*>(.*?)(?:</title|\Z)")
_LANGUAGE = re.compile(r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)")
_LINK = re.compile(r"(?i)<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"<>]*)\"|'([^'<>]*)'|([^\s\"'<>]+))")

_SCHEMA = (
    "id {}, record_id string, warc_type string, refers_to string, target_uri string, content_type string,"
    " content_length long, block_digest string, source_digest string, block string"
)


def _line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def plain_text(page: str) -> str:
    """Visible text of a page, one line for each block element."""
    body = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page)))
    return "\n".join(line for part in body.split("\n") if (line := _line(part)))


def digest(data: bytes) -> str:
    """Labelled digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derive(source_id: str, uri: str | None, page: str, headers: list[tuple[str, str]], source_digest: str | None) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    source_digest = source_digest or digest(page.encode())
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    links = dict.fromkeys(_line(a or b or c) for a, b, c in _LINK.findall(_HIDDEN.sub(" ", page)))
    fields = [*((f"source-{name.lower()}", _line(value)) for name, value in headers), ("source-payload-digest", source_digest)]
    fields += [(name, _line(found[1])) for name, found in (("title", title), ("language", language)) if found]
    fields += [("outlink", link) for link in links if link]
    blocks = (
        ("metadata", "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    )
    return [
        {
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}').urn}>", "warc_type": kind, "refers_to": source_id, "target_uri": uri,
            "content_type": content, "content_length": len(data := block.encode()), "block_digest": digest(data), "source_digest": source_digest, "block": block,
        }
        for kind, content, block in blocks
    ]


def derive_records(
    responses: DataFrame, id_col: str = "page_id", uri_col: str = "url", body_col: str = "html",
    record_id_col: str | None = None, headers_col: str | None = None, digest_col: str | None = None,
) -> DataFrame:
    """Two rows per response: its metadata record and its plain-text conversion record.

    Both name the response in ``refers_to`` and carry its payload digest; the
    metadata block also lists its headers (a map column), title, language and
    outgoing links.  A response without a record id gets one made from its URI
    and ``id_col``, so a rerun names the same records.  A null or empty body
    gives an empty conversion; repeated rows give repeated records; other
    columns are ignored.
    """
    optional = lambda name, kind: F.col(name).cast(kind) if name else F.lit(None).cast(kind)
    rows = responses.select(
        F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.col(body_col).alias("body"), optional(record_id_col, "string").alias("record"),
        F.map_entries(optional(headers_col, "map<string,string>")).alias("headers"), optional(digest_col, "string").alias("digest"),
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                source = row["record"] or f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row["uri"]} {row["id"]}').urn}>"
                headers = [(h["key"], h["value"] or "") for h in row["headers"] or []]
                made += [{"id": row["id"], **r} for r in derive(source, row["uri"], row["body"] or "", headers, row["digest"])]
            yield pa.RecordBatch.from_pylist(made, schema)

    kind = rows.schema["id"].dataType.simpleString()
    texts = ["record_id", "warc_type", "refers_to", "target_uri", "content_type", "content_length", "block_digest", "source_digest", "block"]
    schema = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), *((t, pa.int64() if t == "content_length" else pa.string()) for t in texts)])
    return rows.mapInArrow(convert, _SCHEMA.format(kind)).withColumnRenamed("id", id_col)


def record_text(date: Column) -> Column:
    """A record of :func:`derive_records` as it stands in a WARC file, without the blank lines after it."""
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("warc_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Date", F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")), header("WARC-Refers-To", F.col("refers_to")),
        F.coalesce(header("WARC-Target-URI", F.col("target_uri")), F.lit("")), header("WARC-Block-Digest", F.col("block_digest")),
        header("Content-Type", F.col("content_type")), header("Content-Length", F.col("content_length").cast("string")), F.lit("\r\n"), F.col("block"),
    )


def write_warc(records: DataFrame, path: str, date: Column | None = None) -> None:
    """Write records as gzipped WARC files, one for each task."""
    text = records.select(record_text(F.current_timestamp() if date is None else date).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
