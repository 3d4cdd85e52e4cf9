"""Sample data for manual labelling. Randomness comes from hashing a seed with the ids, so samples are reproducible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorplate.model import Model, Vocabulary
from doorplate.operators.blocking import explode_block_keys
from doorplate.operators.joins import lookup_join
from doorplate.operators.keys import top_n_per_key
from doorplate.operators.labels import PAIR_COLUMNS
from doorplate.operators.matching import (
    Pairing,
    explode_matching_zip_prefixes,
    get_zip_prefixes,
    with_namesake_key,
)
from doorplate.operators.ordering import top_n_rows, with_row_number
from doorplate.operators.parsing import with_profile
from doorplate.storage.scratch import materialize, reuse

PAIR_SAMPLE_SIZE = 30_000
QUEUE_LENGTH = 100
# Up to half of the draws hit the duplicate copy of a pair and are discarded.
_OVERSAMPLING_FACTOR = 2.2


def shuffle_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows in random order, numbered in draw_no. A smaller sample is a prefix of a larger one."""
    return top_n_rows(df, [F.xxhash64(F.lit(seed), key), key], size, "draw_no")


def sample_pairs(
    records: DataFrame,
    gazetteer: DataFrame,
    vocabulary: Vocabulary,
    key: str,
    size: int = PAIR_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``size`` record-point pairs that share a house number or street.

    There are too many such pairs to enumerate. Instead, points are indexed (``slot``) so that each block is a
    contiguous range. Each record samples indices proportionally from its blocks' ranges, and only those are joined.
    """

    def explode_blocks(df: DataFrame, id_col: str, side: str) -> DataFrame:
        return (
            with_profile(df, vocabulary)
            .select(
                F.col(id_col).alias(f"{side}_id"),
                F.col("complete_address").alias(f"{side}_address"),
                F.col("profile.number").alias(f"{side}_number"),
                F.expr(
                    "explode(array(concat('number ', profile.number), concat('street ', profile.street))) AS block"
                ),
            )
            .where("block IS NOT NULL")
        )

    def hash_with_seed(salt: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), *columns)

    indexed_points_df = reuse(
        with_row_number(
            reuse(explode_blocks(gazetteer, "id", "canonical")),
            ["block", "canonical_id"],
            "slot",
        )
    )
    block_ranges_df = indexed_points_df.groupBy("block").agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("slots")
    )
    record_ranges_df = materialize(
        lookup_join(
            reuse(explode_blocks(records, key, "messy")),
            block_ranges_df,
            ["block"],
            "inner",
        )
    )
    sampling_rate = (
        _OVERSAMPLING_FACTOR
        * size
        / (record_ranges_df.agg(F.expr("sum(DOUBLE(slots))")).first()[0] or 1)
    )
    record_ranges_df = record_ranges_df.withColumns(
        {
            "luck": F.pmod(hash_with_seed("luck", "messy_id", "block"), F.lit(2**53))
            / 2**53,
            "start": F.pmod(hash_with_seed("start", "messy_id", "block"), "slots"),
        }
    )
    while True:
        draws_df = (
            record_ranges_df.withColumn(
                "draws",
                F.least(
                    "slots",
                    F.floor(F.col("slots") * min(sampling_rate, 1.0) + F.col("luck")),
                ),
            )
            .where("draws > 0")
            .withColumn("draw", F.expr("explode(sequence(0L, draws - 1))"))
            .withColumn(
                "slot", F.expr("first_slot + (start + draw * slots DIV draws) % slots")
            )
        )
        # A pair sharing both number and street appears in two blocks; deduplicate by keeping the number block.
        pairs_df = draws_df.join(indexed_points_df.drop("block"), "slot").where(
            "block LIKE 'number %' OR messy_number != canonical_number"
        )
        id_cols = ["messy_id", "canonical_id"]
        sample_df = materialize(
            pairs_df.select(*id_cols, *PAIR_COLUMNS)
            .orderBy(hash_with_seed("order", *id_cols), *id_cols)
            .limit(size)
        )
        if sampling_rate >= 1 or sample_df.count() == size:
            return sample_df
        sampling_rate *= 2


def label_queue(
    records: DataFrame,
    gazetteer: DataFrame,
    labels_df: DataFrame,
    model: Model,
    length: int = QUEUE_LENGTH,
) -> DataFrame:
    """Return the unlabelled address pairs with confidence closest to 0.5, breaking ties by highest pair_count.

    Large blocks are first searched within a small edit distance. The search widens only if other pairs could still
    enter the queue.
    """
    messy_blocks_df = explode_block_keys(
        reuse(_select_queue_texts(records, labels_df, model, "messy", length)), model
    )
    point_blocks_df = explode_block_keys(
        materialize(
            _select_queue_texts(gazetteer, labels_df, model, "canonical", length)
        ),
        model,
    )

    def explode_prefixes(
        blocks_df: DataFrame, side: str, other_df: DataFrame, other_side: str
    ) -> DataFrame:
        other_df = other_df.withColumnRenamed(f"{other_side}_reach", "reach")
        return explode_matching_zip_prefixes(
            blocks_df, other_df, model, f"{side}_reach"
        )

    messy_df = explode_prefixes(messy_blocks_df, "messy", point_blocks_df, "canonical")
    pairing = Pairing(
        explode_prefixes(point_blocks_df, "canonical", messy_blocks_df, "messy"),
        model,
        ["reach"],
    )

    def build_queue(max_edits: int | None) -> DataFrame:
        # A pair can match on several zip prefixes; keep only the broadest one that both addresses are eligible for.
        pairs_df = pairing.pairs(messy_df, max_edits).where(
            "reach IN (messy_reach, canonical_reach)"
        )
        unlabelled_df = pairs_df.join(
            labels_df.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_anti"
        ).selectExpr(
            *PAIR_COLUMNS,
            "z",
            "confidence",
            "messy_rows * canonical_rows AS pair_count",
        )
        return top_n_rows(
            unlabelled_df,
            [F.abs("z"), F.desc("pair_count"), *PAIR_COLUMNS],
            length,
            "queue_rank",
        ).drop("z")

    for max_edits in pairing.useful_limits:
        if (
            min_remaining_margin := 0.5
            - model.classifier.best_confidence_beyond(max_edits)
        ) > 0:
            queue_df = materialize(build_queue(max_edits))
            if (
                queue_df.where(
                    F.abs(F.col("confidence") - 0.5) < min_remaining_margin
                ).count()
                == length
            ):
                return queue_df
    return build_queue(None)


def _select_queue_texts(
    df: DataFrame, labels_df: DataFrame, model: Model, side: str, length: int
) -> DataFrame:
    """Return one side's distinct addresses, with row counts and the broadest zip prefix at which they can be queued.

    Addresses with the same profile score identically. An address ranked below ``length`` never-labelled addresses
    of its profile is outranked by that many pairs whatever it is paired with, so it can be pruned. The same applies
    within a namesake key for pairs across zips, but the limit grows by ``length`` for each more specific prefix,
    whose addresses may score differently.
    """
    address_col = f"{side}_address"
    count_col = f"{side}_rows"
    combined_df = df.selectExpr(
        f"complete_address AS {address_col}", "false AS labelled"
    ).unionByName(labels_df.selectExpr(address_col, "true AS labelled"))
    addresses_df = combined_df.groupBy(address_col).agg(
        F.expr(f"count_if(NOT labelled) AS {count_col}"),
        F.expr("max(labelled) AS labelled"),
    )
    profiled_df = with_profile(
        addresses_df.where(F.col(count_col) > 0), model.vocabulary, address_col
    )
    partition_cols = ["namesakes", "on_its_own"]
    order_by = [F.desc(count_col), address_col]
    broadest_prefix_col = f"{side}_reach"
    most_specific_prefix, *broader_prefixes = reversed(get_zip_prefixes(model))
    keyed_df = with_namesake_key(profiled_df, model).withColumn(
        "on_its_own", F.when(F.col("labelled"), F.col(address_col))
    )
    top_df = top_n_per_key(
        keyed_df.withColumn(broadest_prefix_col, most_specific_prefix),
        [*partition_cols, broadest_prefix_col],
        order_by,
        length,
    )
    # All broader prefixes share one shuffle. Each group holds at most ``length`` addresses per five-digit zip.
    top_df = (
        top_df.repartition(*partition_cols) if broader_prefixes else top_df
    ).withColumn("leads", F.lit(True))
    for limit_multiplier, prefix in enumerate(broader_prefixes, start=2):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols, "leads", prefix).orderBy(*order_by)
        )
        top_df = top_df.withColumn(
            "leads", F.col("leads") & (rank <= limit_multiplier * length)
        )
        top_df = top_df.withColumn(
            broadest_prefix_col,
            F.when(F.col("leads"), prefix).otherwise(F.col(broadest_prefix_col)),
        )
    return top_df.select(address_col, count_col, "profile", broadest_prefix_col)
