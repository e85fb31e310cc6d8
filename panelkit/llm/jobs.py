"""Corpus jobs: each applies one operator, with production parameters, to a
whole table of ``data_dir`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    language,
    licences,
    line_rules,
    mixing,
    neighbours,
    packing,
    quality_model,
    secrets,
    simhash,
    url_trust,
    warc,
)
from panelkit.llm.common import held_out, join_lookup, read_table
from panelkit.session import fresh_output_dir, materialize

PAGE_RECORD = "urn:page:"

URL_RULES = [
    url_trust.Rule("org/", allow=True),
    url_trust.Rule("example.org/es/", allow=False),
    url_trust.Rule("example.org/en/1", allow=False),
    url_trust.Rule("com/fr/", allow=True),
    url_trust.Rule("com/de/", allow=False),
]


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the rule behind it, if any."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return url_trust.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    rows = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    rows = line_rules.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *line_rules.MEASURES, "base_failed", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it is in."""
    rows = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, bits=4)
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                       "component_id")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth vector, by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), neighbours.integer_vectors("embedding").alias("vector"))
    found = neighbours.nearest(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= quality_model.GOOD_FROM).cast("int").alias("predicted"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in each document; ``licence`` is the one that fits best."""
    rows = licences.find_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    best = F.array_max(F.transform("licences", lambda x: F.struct(x["dice"], x["licence"])))
    return rows.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "licences")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets, with a hash of those that patterns find."""
    rows = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    by_form = F.filter("secrets", lambda s: s["kind"] != "entropy")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return rows.select("doc_id", *counts, F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens, with a checksum of its ids.

    ``tokenizers`` is the folder of the vocabulary file, by default that named by TOKENIZER_DIR.
    """
    return digest_pieces(packing.pack(read_table(spark, data_dir, "documents"), vocabulary(tokenizers)))


def vocabulary(folder: str | None = None) -> str:
    """Path of the vocabulary that documents are packed with."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def digest_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what these say of each page.

    A page whose html another page with a smaller id has too becomes a revisit
    of that page, whose record alone holds the payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html.alias("html"), warc.sha1_base32(html).alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("n")).where("n > 1")
    first = materialize(spark, first.select(F.col("digest").alias("_digest"), "_first"), "page-revisits")
    # Digests are unique there, so a page that is listed twice stays two records.
    rows = join_lookup(pages, first, F.col("digest") == F.col("_digest")).withColumn(
        "first_id", F.when(F.col("page_id") > F.col("_first"), F.col("_first")))
    record = F.concat(F.lit(PAGE_RECORD), F.col("page_id").cast("string"))
    records = rows.select(
        F.coalesce(record, F.lit(PAGE_RECORD)).alias("id"),
        F.when(F.col("first_id").isNull(), "response").otherwise("revisit").alias("type"), "url",
        F.concat(F.lit(PAGE_RECORD), F.col("first_id").cast("string")).alias("refers_to"), "digest",
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.when(F.col("first_id").isNull(), F.col("html").cast("binary")).alias("payload"))
    folder = fresh_output_dir(spark, "warc")
    warc.write_archives(records, folder)

    def page(column: str):
        return F.expr(f"try_cast(substr({column}, {len(PAGE_RECORD) + 1}) as long)")

    return warc.read_archives(spark, folder, payloads=False).select(
        page("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
