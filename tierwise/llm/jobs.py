"""The training-text jobs with their production parameters, each a function of
the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.llm import (
    decontamination,
    hard_negatives,
    license_scan,
    line_dedup,
    mixture,
    ngram_join,
    rule_ledger,
    secret_scan,
    token_store,
    toxicity,
    whitening,
)
from tierwise.llm.common import stored, work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
POLICY = "v2"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a compressed store and read it back:
    where each document starts, its length and the checksum of its ids."""
    path = work_folder(spark, "token-store")
    token_store.write_token_store(table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_store.read_token_store(spark, path, with_ids=False)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document once, keep the ledger, and apply the current policy.
    The first policy version is the base that every later one includes."""
    ledger = stored(rule_ledger.rule_ledger(table(spark, folder, "documents")), "rule-ledger")
    return ledger.select(
        "doc_id",
        *rule_ledger.MEASURES[:5],
        (~rule_ledger.passes("v1")).alias("base_failed"),
        rule_ledger.passes(POLICY).alias("kept"),
        "failed",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items they
    come from."""
    found = decontamination.benchmark_matches(F.col("text"), table(spark, folder, "benchmark"))
    return table(spark, folder, "documents").select("doc_id", found.alias("m")).select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"),
        "m.spans",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to 150 % of the corpus, repeating no document more than
    twice, and show what the mix takes of each document."""
    docs = table(spark, folder, "documents")
    plan = mixture.mixture_plan(docs, cycled_weights(docs), share=1.5, ceiling=2.0)
    rows = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size")).join(
        plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source"))
    )
    taken = (F.col("size") * mixture.copies(F.col("doc_id"), F.col("size"), plan)).alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", taken)


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, 3, ... for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(3))
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that several documents share. The documents arrive in two
    deliveries, as those of a growing corpus do."""
    docs = table(spark, folder, "documents")
    store = line_dedup.LineStore(spark, work_folder(spark, "line-store"))
    early = F.coalesce(F.xxhash64("doc_id") > 0, F.lit(True))
    store.add(docs.where(early))
    store.add(docs.where(~early))
    kept = line_dedup.drop_shared_lines(docs, store)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier that learns from four fifths of the
    labelled documents; the others, marked ``held_out``, show how good it is."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model, docs).alias("score"), "lang"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        toxicity.over_threshold(F.col("score"), F.col("lang"), model).alias("flagged"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word runs are similar at 0.8 or more."""
    return ngram_join.similar_texts(table(spark, folder, "documents"), threshold=0.8, recall=0.999)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices that documents carry."""
    return license_scan.license_matches(table(spark, folder, "documents"), license_scan.notices(spark))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, against all. A seventh of the labels
    is moved on by one, as the classes of a retrieval set overlap at their edges."""
    rows, moved = table(spark, folder, "embeddings"), F.col("vec_id") % 7 == 0
    label = F.when(moved, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), is_anchor=F.col("vec_id") % 100 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document, and count those of the general kinds."""
    docs = table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    general = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in general),
        F.sha2(secret_scan.span_list(of(*general)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project every vector on the four leading components, at unit variance."""
    return whitening.whitened_embeddings(table(spark, folder, "embeddings"), count=4)
