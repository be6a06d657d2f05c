"""From raw documents to token ids, stage by stage.

Every stage gets what its predecessor kept, written as Parquet and read again, so
a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import decontamination, jobs, mixture, ngram_join, rule_ledger, token_store
from tierwise.llm.common import stored, work_folder


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule of the current policy rejects."""
    return rule_ledger.keep_passing(docs, jobs.POLICY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar ones."""
    return ngram_join.one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixture.mixed(docs, mixture.mixture_plan(docs, jobs.cycled_weights(docs), share=1.5, ceiling=2.0))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids: where each document starts in the stored stream."""
    path = work_folder(spark, "token-store")
    token_store.write_token_store(docs, path, jobs.tokenizer_file(), jobs.END_ID)
    return token_store.read_token_store(spark, path, with_ids=False)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixture", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
