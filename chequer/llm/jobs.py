"""Jobs over the corpus tables, each a function of (spark, folder with the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.llm import decontaminate, jaccard, language_model, mixing, quality, repeats, reputation, sharding, toxicity

# Verdict, host and path of the URL rules that always hold.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# A mixture of two domains with own weights for languages and for the largest source.
CURATED = ["src1", "src2", "src3", "src4", "src5"]
MIXTURE = {("curated",): 2.0, ("web",): 3.0, ("web", "en"): 3.0, ("curated", "en"): 2.0, ("web", "en", "src0"): 2.0}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict, by rules and host reputation."""
    pages = _table(spark, sf_dir, "pages")
    return reputation.judge_urls(pages.withColumn("poor", reputation.decorated_pages(pages)), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return decontaminate.contamination_digests(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn to half of the corpus's tokens, by domain, language and source."""
    return mix_documents(_table(spark, sf_dir, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    domain = F.when(F.col("source").isin(CURATED), "curated").otherwise("web")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE, budget=0.5, tokens=mixing.word_count(F.col("text")))


def _part_of(key: str, parts: int) -> Column:
    """A document's share of a fixed split: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string")) % parts


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_part_of("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_part_of("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = _table(spark, sf_dir, "documents")
    return quality.judge_documents(docs, quality.fit_line_model(docs, _table(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 85 percent or more of common four-word n-grams."""
    linked = jaccard.linked_documents(_table(spark, sf_dir, "documents"), size=4, percent=85)
    return linked.select(F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when passages of 400 bytes that occur elsewhere are taken out.

    ``text`` is also without shorter passages of over 50 words.
    """
    out = repeats.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"), n_words=51)
    return out.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", F.col("kept").alias("text"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from those outside the held-out seventh."""
    docs = _table(spark, sf_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(_part_of("doc_id", 7) != 2))
    return scored.withColumnRenamed("id", "doc_id").withColumn("held_out", _part_of("doc_id", 7) == 2)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, dealt to 40 equal shards."""
    return sharding.shard_digests(_table(spark, sf_dir, "documents"), shards=40)
