"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes what the previous one kept. All but the last return documents with
their columns unchanged; the last returns their token ids. Stages are written to the
shared folder one by one, so a failure repeats one stage and not the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.llm import bpe, exact_dedup, jobs, simhash, toxicity
from statwerk.session import save_shared
from statwerk.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic, by a model fitted on the folder's labels."""
    model = jobs.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with linked fingerprints: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less."""
    return jobs.mix_documents(docs).where("sampled").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    tokenizer = bpe.default_tokenizer()
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    same = bpe.decode_ids("token_ids", tokenizer) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                          "token_ids", same.alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", balance),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_shared(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
