"""Pages written to archives and read back, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib

import corpus_pipeline
from stockflow.llm import web_archive


def test_archive_round_trip(spark, tmp_path):
    urls = ["http://b.example.com/x?q=1#top", "https://User@A.example.com:8080/\r\nInjected: 1", None, "", "nonsense", "http://[bad"]
    htmls = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "same", "same", "same", "x" * 200_000]
    pages = [(i, urls[i % len(urls)], htmls[i % len(htmls)]) for i in range(60)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archive")
    web_archive.write_archive(frame, folder, "2024-01-01T00:00:00Z")
    firsts: dict[bytes, int] = {}
    want = set()
    for i, _, html in pages:
        payload = (html or "").encode()
        first = firsts.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.add((i, "response", None, payload, len(payload), digest) if first == i else (i, "revisit", first, None, len(payload), digest))
    found = web_archive.read_pages(frame, folder).collect()
    assert {tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found} == want
    missing = spark.createDataFrame([(7000, "http://b.example.com/x")], "page_id long, url string")
    assert web_archive.read_pages(missing, folder).count() == 0


def test_reversed_hosts(spark):
    row = spark.createDataFrame([("https://blog.Example.com:443/a/B?c#d",)], "url string").select(web_archive.url_key("url")).first()
    assert row[0] == "com,example,blog)/a/B?c"


def test_pipeline_keeps_clean_documents_once(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001").toPandas()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").toPandas()
    assert packed["doc_id"].is_unique and set(docs.columns) <= set(packed.columns)
    assert 0.6 * len(docs) < len(packed) < len(docs)
    assert not packed["text"].str.contains(r"[a-z0-9]@mail\d").any()
    assert (packed["n_chars"] == packed["text"].str.len()).all()
