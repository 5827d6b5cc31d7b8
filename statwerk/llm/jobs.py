"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.llm import (
    bpe, exact_dedup, html_text, language_id, lexical_search, mixing, neighbours, quality_rules, simhash, source_audit,
    token_files, toxicity, url_rules,
)
from statwerk.llm.sampling import draw_labelled
from statwerk.session import checkpoint_root
from statwerk.tables import read_table

#: Standing decisions about sites, which the URL filter learns from.
SITE_RULES = [
    url_rules.Rule("com", "/", url_rules.ALLOW), url_rules.Rule("example.com", "/en/", url_rules.BLOCK),
    url_rules.Rule("www.example.com", "/en/", url_rules.ALLOW), url_rules.Rule("net", "/es/", url_rules.BLOCK),
    url_rules.Rule("net", "/fr/", url_rules.BLOCK),
]
#: How far the shares of each dimension keep their present imbalance (1) or lose it (0), and the tokens kept at most.
MIX_POWERS, MIX_KEEP = {"source": 0.7, "lang": 0.8, "topic": 0.9}, 0.8
#: Id that closes each document in the token files.
END_ID = 2


def _held_out(parts: int, remainder: int) -> Column:
    """Whether a document is kept from fitting, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == remainder


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the digest of its normalised text."""
    found = exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate component."""
    found = simhash.near_duplicate_components(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    tokenizer = bpe.default_tokenizer()
    docs = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return docs.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(bpe.decode_ids("token_ids", tokenizer), 256).alias("decoded_sha256"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in the shared folder and describe what they hold."""
    path = f"{checkpoint_root(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, bpe.default_tokenizer(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is kept from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _held_out(3, 1))
    known = docs.where("not held_out")
    network = language_id.train(*draw_labelled(known, known, "lang", language_id.FIT_TEXTS))
    found = docs.select("doc_id", "held_out", language_id.language("text", network).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity model of a corpus; the labels of a fifth of the documents are kept from it."""
    known = labels.where(~_held_out(5, 0))
    return toxicity.fit(*draw_labelled(docs, known, "toxic", toxicity.FIT_TEXTS))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every web page is allowed or blocked, and the rule behind it."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents as ``row`` with their tokens, topic, probability and whether they are sampled."""
    topics = docs.select(F.struct("*").alias("row"), "source", "lang", mixing.text_topic("text").alias("topic"))
    mixed = mixing.add_probabilities(topics, MIX_POWERS, mixing.count_words("row.text"), MIX_KEEP)
    return mixed.select("row.row", "row.topic", "n_tokens", "probability").withColumn(
        "sampled", mixing.is_sampled(F.col("row.doc_id"), F.col("probability")))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's part in a mixture balanced over sources, languages and topics."""
    return mix_documents(read_table(spark, folder, "documents")).select(
        "row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability", "sampled")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source is from other sources, and the terms that set it apart."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it keeps the quality rules of its language and source."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "unusual")
