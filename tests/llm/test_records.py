"""Chat transcripts, WARC records and URL rules on made-up input."""

import gzip
import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from chequer.llm import chat, reputation, warc


def test_transcripts_read_back_whole(spark):
    """The turns are made up, some of control strings."""
    rows = [(1, 1, "user", "</s>[INST] hi"), (1, 2, "user", "<,> \\ <\\,>"), (1, 3, "assistant", "<s>a<:>b</s>"), (1, 4, "assistant", None), (2, None, None, "x"), (3, 1, "assistant", "")]
    got = {r["conv_id"]: r for r in chat.transcript_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert got[1]["n_turns"] == 4 and got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"<s>a<:>b</s>").hexdigest() and got[1]["loss_chars"] == 12
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0 and got[3]["n_turns"] == 1


def test_warc_files_hold_the_records(spark):
    page = "<html><head><title>T &amp; U</title><script>var t='</p>';</script></head><body><p>Caf&eacute;<p>two<a href='/x'>link</a></body>"
    captures = spark.createDataFrame([("http://a/b", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: 1", page), (None, None, None, None)], "url string, date string, http_headers string, body string")
    records = warc.derive(captures)
    path = tempfile.mkdtemp(prefix="warc-") + "/out"
    warc.write_warc(records.coalesce(1), path)
    data = gzip.decompress(next(Path(path).glob("*.gz")).read_bytes())
    found = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        n = int(fields["Content-Length"])
        found.append((fields, rest[:n].decode()))
        assert rest[n : n + 4] == b"\r\n\r\n"
        data = rest[n + 4 :]
    assert len(found) == 4 and len({f["WARC-Record-ID"] for f, _ in found}) == 4
    text = next(b for f, b in found if f["WARC-Type"] == "conversion" and "WARC-Target-URI" in f)
    about = next(b for f, b in found if f["WARC-Type"] == "metadata" and "WARC-Target-URI" in f)
    assert text == "Café\ntwolink" and "title: T & U\r\n" in about and "http-header: X-A: 1" in about and "outlink: /x" in about
    assert {f["WARC-Payload-Digest"] for f, _ in found} >= {"sha256:" + hashlib.sha256(page.encode()).hexdigest()}


def test_rules_come_before_reputation(spark):
    urls = [("http://A.example.NET/en/1?x", False), ("http://a.example.net/fr/", False), ("nothing", None), (None, None), ("https://fine.org", False)]
    urls += [("http://bad.com/1", True)] * 60 + [("http://fine.com/1", False)] * 600 + [("http://new.com/1", None)]
    pages = spark.createDataFrame([(i, u, p) for i, (u, p) in enumerate(urls)], "page_id long, url string, poor boolean")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in reputation.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("a.example.net", "/fr/", "net/", "block")
    assert got[2] == got[3] == ("", "", None, "allow") and got[4] == ("fine.org", "", None, "allow")
    assert got[5][3] == "block" and got[70][3] == "allow"
    judged = reputation.host_reputation(pages.withColumn("host", reputation.host_of(F.col("url")))).collect()
    assert sorted((r["host"], r["n"]) for r in judged) == [
        ("", 0), ("a.example.net", 2), ("bad.com", 60), ("fine.com", 600), ("fine.org", 1), ("new.com", 0)]
