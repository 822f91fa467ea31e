"""Documents with columns named like the operators' own, empty tables and a text of megabytes; all made up."""

import pytest
from pyspark.sql import functions as F

from chequer.llm import decontaminate, jaccard, mixing, repeats, reputation

CLASHING = ("_row", "row", "doc", "_full", "_last", "_place", "_level0", "hit_words", "_pieces", "_key", "_hash", "text_hash", "spans", "id", "component",
            "_reputed", "page", "host", "path", "poor_", "n_words", "kept", "runs", "epoch_")
PASSAGE = " ".join(f"word{i}" for i in range(30))


def mixed(docs):
    return mixing.mix(docs, {"lang": F.col("lang")}, {("en",): 1.0}, budget=1.0, tokens=mixing.word_count(F.col("text"))).drop("epoch")


def without_words(docs):
    items = docs.sparkSession.createDataFrame([("q1", PASSAGE)], "item_id string, text string")
    return decontaminate.remove_contaminated(docs, items, spans=True)


def without_documents(docs):
    items = docs.sparkSession.createDataFrame([("q1", "never seen " * 20)], "item_id string, text string")
    return decontaminate.remove_contaminated(docs, items)


OPERATORS = [mixed, without_words, without_documents, jaccard.drop_near_copies, repeats.cut_repeats]


@pytest.mark.parametrize("operator", OPERATORS)
def test_own_column_names_are_free(make_docs, operator):
    docs = make_docs(["one text " + PASSAGE, "two, quite another text", None])
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    got = operator(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {0, 1} <= {r["doc_id"] for r in rows}
    assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)


@pytest.mark.parametrize("operator", OPERATORS)
def test_no_documents(make_docs, operator):
    assert operator(make_docs(["x"]).where("false")).count() == 0


def test_a_text_of_megabytes(make_docs):
    text = " ".join(f"w{i}" for i in range(500_000))
    docs = make_docs([text, "short"])
    for operator in (mixed, without_documents, jaccard.drop_near_copies, repeats.cut_repeats):
        assert {r["doc_id"]: r["text"] for r in operator(docs).collect()} == {0: text, 1: "short"}, operator


def test_urls_with_own_column_names(spark):
    pages = spark.createDataFrame([(i, "http://a.net/x" if i else None, False, "own") for i in range(3)], "page_id long, url string, poor boolean, _reputed string")
    got = reputation.judge_urls(pages, [("block", "net", "/")]).orderBy("page_id").collect()
    assert [(r["verdict"], r["_reputed"], r["poor"]) for r in got] == [("allow", "own", False), ("block", "own", False), ("block", "own", False)]
    assert reputation.judge_urls(pages.where("false"), [("block", "net", "/")]).count() == 0
