"""Queries that run each operator with production settings on a table directory, replacing long texts with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.llm import classifier, mixing
from rainledger.llm.decontamination import contamination_report
from rainledger.llm.html_text import extract_pages
from rainledger.llm.language_model import score_texts
from rainledger.llm.lines import duplicate_line_report
from rainledger.llm.quality_rules import evaluate_quality
from rainledger.llm.simhash import find_near_duplicate_groups
from rainledger.llm.substrings import remove_repeated_passages
from rainledger.llm.tables import SOURCE_WEIGHTS, read_corpus_table


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null ``doc_id`` are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as part of 13-word passages found in an earlier document."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        _sha256(F.col("text")).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix with source weights 5, 2, 1."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    plan_df = mixing.build_mixing_plan(
        docs, mixing.compute_cyclic_rates(docs, SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies AS taken"),
        "copies",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    scored_df = score_texts(
        read_corpus_table(spark, sf_dir, "documents"), trains=~_is_held_out(7, 2)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored_df.select(
        "doc_id", (~F.col("trains")).alias("held_out"), *metric_cols
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on four fifths of the labels."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(5, 0)
    weights = classifier.train_classifier(
        docs, labels.filter(~held_out).selectExpr("doc_id", "quality AS label")
    )
    score = classifier.score(spark.sparkContext.broadcast(weights), F.col("text"))
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they occur in three or more documents."""
    report_df = duplicate_line_report(read_corpus_table(spark, sf_dir, "documents"))
    return report_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_pages(read_corpus_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "item_ids")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics, fixed-rule result and outlier check within its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(read_corpus_table(spark, sf_dir, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
