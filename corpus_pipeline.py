"""From raw documents to packed training sequences, in five stored stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.llm.expressions import free_name
from costshare.llm.near_duplicates import drop_near_duplicates
from costshare.llm.packing import pack_documents
from costshare.llm.quality import judge_quality
from costshare.llm.secrets import redact_secrets
from costshare.llm.toxicity import THRESHOLD, labelled_sample, may_learn_from, score_toxicity, train
from costshare.session import new_run_dir
from costshare.sources.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    sample = labelled_sample(docs.where(may_learn_from()), read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "_score")
    scored = score_toxicity(docs, train(sample["text"].tolist(), sample["toxic"].to_numpy()), into=score)
    return scored.where(F.col(score) < THRESHOLD).drop(score)


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs, "_quality")
    return judge_quality(docs, into=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and their lengths counted again."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents with their places in sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written as Parquet and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, "corpus"))
    return docs
