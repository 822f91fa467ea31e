"""Derived WARC records: plain text and metadata of captured pages, tied to their responses.

Every capture gives a ``conversion`` record (the page's visible text) and a ``metadata``
record (title, links and the response's own headers). Both name the response in
WARC-Refers-To and carry the digest of its payload. Identifiers are computed from the
capture, so a task that runs again writes the same records.

Nulls and odd input: a null body or header is empty and still gives both records; a null
url or date leaves its header out; equal captures give equal records.
"""

from __future__ import annotations

import html
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)|<title\b[^>]*>.*?(?:</title\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
LINK = re.compile(r"<a\b[^>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
BREAK = re.compile(r"<(?:/?(?:p|div|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|blockquote|pre|dd|dt)\b[^>]*|br\b[^>]*)>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|<[a-zA-Z/!?][^>]*>")
SPACES, LINES = re.compile(r"[ \t\r\f\v\xa0]+"), re.compile(r" ?\n[ \n]*")


def visible_text(page: str) -> str:
    """What a reader sees of an HTML page: a line per block, tags and hidden parts gone, entities decoded."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return LINES.sub("\n", SPACES.sub(" ", text)).strip()


PAGE = T.StructType([T.StructField("text", T.StringType()), T.StructField("title", T.StringType()), T.StructField("links", T.ArrayType(T.StringType()))])


@F.pandas_udf(PAGE)
def read_html(pages: pd.Series) -> pd.DataFrame:
    pages = pages.fillna("")
    title = lambda p: " ".join(html.unescape(m[1]).split()) if (m := TITLE.search(p)) else ""
    links = lambda p: ["".join(html.unescape(a or b or c).split()) for a, b, c in LINK.findall(p)]
    return pd.DataFrame({"text": pages.map(visible_text), "title": pages.map(title), "links": pages.map(links)})


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def record_id(*parts: Column) -> Column:
    """A urn:uuid made from the parts, the same in every run."""
    joined = F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(joined), r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def derive(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two records per capture (``url``, ``date``, ``http_headers``, ``body``, perhaps ``record_id``).

    Returns the ``keep`` columns and record_type, record_id, refers_to, target_uri, date,
    payload_digest (of the response), block_digest, content_type, content_length, block.
    """
    url, date = F.col("url"), F.col("date")
    headers, body = F.coalesce("http_headers", F.lit("")), F.coalesce("body", F.lit(""))
    source = F.col("record_id") if "record_id" in captures.columns else record_id(url, date, F.sha2(headers, 256), F.sha2(body, 256))
    read = captures.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keep)], url.alias("target_uri"), date.alias("date"), headers.alias("_headers"),
                           source.alias("refers_to"), digest(body).alias("payload_digest"), read_html(body).alias("_page"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    own_headers = F.filter(F.split("_headers", r"\r?\n"), lambda h: h.contains(":"))
    about = F.concat(
        field("title", F.col("_page.title")), field("text-digest", digest(F.col("_page.text"))),
        F.array_join(F.transform(own_headers, lambda h: field("http-header", h)), ""),
        F.array_join(F.transform("_page.links", lambda l: field("outlink", l)), ""))
    kinds = F.array(F.struct(F.lit("metadata").alias("record_type"), F.lit("application/warc-fields").alias("content_type"), about.alias("block")),
                    F.struct(F.lit("conversion").alias("record_type"), F.lit("text/plain; charset=utf-8").alias("content_type"), F.col("_page.text").alias("block")))
    rows = read.select("*", F.explode(kinds).alias("_r")).select("*", "_r.*")
    return rows.select(*[F.col(f"_k{i}").alias(k) for i, k in enumerate(keep)], "record_type", record_id(F.col("refers_to"), F.col("record_type")).alias("record_id"),
                       "refers_to", "target_uri", "date", "payload_digest", digest(F.col("block")).alias("block_digest"), "content_type",
                       F.octet_length("block").cast("long").alias("content_length"), "block")


def as_warc(records: DataFrame) -> DataFrame:
    """One string column ``value``: each record with its headers, as it stands in a WARC file."""
    line = lambda name, column: F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " "), F.lit("\r\n"))).otherwise("")
    return records.select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", "record_type"), line("WARC-Record-ID", "record_id"), line("WARC-Refers-To", "refers_to"),
        line("WARC-Target-URI", "target_uri"), line("WARC-Date", "date"), line("WARC-Payload-Digest", "payload_digest"),
        line("WARC-Block-Digest", "block_digest"), line("Content-Type", "content_type"), line("Content-Length", "content_length"),
        F.lit("\r\n"), F.col("block")).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write gzipped WARC files with Spark's text writer; the line separator is the end of a record."""
    as_warc(records).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
