"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each query applies one operator to all documents and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.llm import language, mixing, ppm, secret_scan, toxicity, unigrams
from doorplate.llm.corpus import row_key
from doorplate.llm.decontamination import build_contamination_report
from doorplate.llm.licence_templates import COMMON_PHRASES
from doorplate.llm.licences import scan_licences
from doorplate.llm.near_duplicates import cluster_near_duplicates
from doorplate.llm.passages import deduplicate_passages
from doorplate.storage.scratch import repartition_small_input

# Default mix: round-robin source weights, output size relative to the corpus, and maximum copies per document.
MIX_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_small_input(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those in known formats."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(secret_scan.build_labelled_samples(docs))
    known_format_secrets = F.filter(
        "secrets", lambda secret: secret.kind != secret_scan.RANDOM_KIND
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_secrets, secret_scan.SECRET_FORMATS),
        F.sha2(format_spans(known_format_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing for a few changed words."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds and marking the other as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language.identify_languages(
        docs, language.train_dictionaries(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labels from four of five folds; the other is marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and long passages, returning each document's remaining text and removed spans."""
    return deduplicate_passages(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's copy count in the default mix and the number of words it contributes."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, MIX_WEIGHTS), **MIX_OPTIONS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and highest template coverage. The ``base`` columns cover common phrases only."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention.template < len(COMMON_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_mentions).cast("bigint").alias("n_base"),
        F.array_min(base_mentions.first_word).alias("first_word"),
        F.array_max(base_mentions.first_word).alias("last_word"),
        format_labels(base_mentions.label).alias("base_labels"),
        format_labels(F.concat("mentions.label", "spans.label")).alias("labels"),
        F.nvl(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model, with a unigram baseline as ``base_score``.

    Both models are trained on six of seven folds; the remaining fold is marked ``held_out``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    train_docs = docs.where(~held_out)
    key_cols = [F.struct("doc_id", row_key()).alias("doc")]
    unigram_model = unigrams.train_unigrams(train_docs)
    baseline = unigrams.score_unigrams(docs, unigram_model, key_cols).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = ppm.score_ppm(docs, ppm.train_ppm(train_docs), key_cols).join(
        baseline.dropDuplicates(["doc"]), "doc"
    )
    return scores.withColumn("doc_id", F.col("doc.doc_id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
