"""Prepare a training corpus: filter by language, deduplicate, decontaminate, mask secrets and mix the sources.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Stages preserve their input columns and return an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorplate.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    secret_scan,
)
from doorplate.llm.queries import MIX_OPTIONS, MIX_WEIGHTS, read_table
from doorplate.session import build_session
from doorplate.storage.scratch import repartition_small_input, materialize_stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no identifiable language.

    The dictionaries are trained on the ``lang`` column, and unlabelled rows are classified like any other.
    If no row is labelled, no language can be identified and all rows are dropped.
    """
    return language.drop_unidentified(docs, language.train_dictionaries(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or no id are always kept."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars``, which is null for null text. No rows are dropped."""
    model = secret_scan.train_randomness_model(secret_scan.build_labelled_samples(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to match the standard mix weights. Adds ``copy_no``."""
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, MIX_WEIGHTS), **MIX_OPTIONS
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_stage(
            spark, partial(stage, spark, repartition_small_input(docs), sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the prepared corpus to, as Parquet"
    )
    options = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
