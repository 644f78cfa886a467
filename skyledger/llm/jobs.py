"""Jobs over a folder that holds the tables ``documents``, ``labels`` and ``pages`` as Parquet.

Each function takes a Spark session and the folder, applies one operator to its whole table and
returns the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (content_sort, jaccard_join, language_id, license_scan, line_dedup, main_text, packing, passage_quality, quality_rules,
                           source_mix, url_filter, whitening)

# Hosts and paths that are known to be good or bad for training data.
URL_RULES = [url_filter.Rule("com", "/", True), url_filter.Rule("example.com", "/en/", False), url_filter.Rule("www.example.com", "/en/", True),
             url_filter.Rule("net", "/es/", False), url_filter.Rule("net", "/fr/", False)]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def passage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from labels of documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = passage_quality.learn(docs, read(spark, folder, "labels").where(~held_out()))
    return passage_quality.score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices that documents carry."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents")
    return quality_rules.judge_documents(docs, quality_rules.learn(docs, read(spark, folder, "labels")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from documents that are not held out."""
    docs = read(spark, folder, "documents")
    known = language_id.learn(docs.where(~held_out()))
    return language_id.identify(docs, known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the document that stays of each."""
    return content_sort.exact_duplicates(read(spark, folder, "documents"))


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat across documents, exactly or nearly, and the one that stays of each group."""
    return line_dedup.near_duplicate_lines(read(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 hundredths of their four-word shingles."""
    return jaccard_join.near_duplicates(read(spark, folder, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and decision of each document under raked source, language and topic weights."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    sampled = source_mix.sample_documents(docs, source_mix.learn_mix(docs))
    return sampled.select("doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_n_words").alias("n_words"),
                          F.col("_probability").alias("probability"), F.col("_sampled").alias("sampled"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed, by rule or by its likeness to accepted addresses."""
    judged = url_filter.filter_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "decision.host", "decision.path", "decision.rule",
                         F.when(F.col("decision.allowed"), "allow").otherwise("block").alias("verdict"), "decision.score")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened values of each embedding, one row for each component."""
    vectors = read(spark, folder, "embeddings")
    model = whitening.learn(vectors)
    white = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    n, explained, error = (model.vectors, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return white.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, "place").alias("explained"),
                        F.lit(error).alias("identity_error"))
