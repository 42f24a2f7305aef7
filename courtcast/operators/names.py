"""Fuzzy matching of misspelt team names to their canonical spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.operators.joins import skew_join, union_all
from courtcast.session import get_shuffle_partitions
from courtcast.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Initial prefix length for blocking keys, which bounds the number of keys per name.
BLOCKING_KEY_LENGTH = 32


def resolve_team_names(
    box_scores: DataFrame,
    matchups: DataFrame,
    rosters: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest a match for every name that is not the canonical spelling of a team with box scores.

    Names are normalised by lowercasing and trimming. A name with its own `box_rows` can only match
    a spelling with the same normalised form; one with only `mentions` in matchups and rosters can
    match within `max_edits`. `suggested_team` is chosen by lowest edit distance, then most box
    scores, then name order. Both it and `edits` are null if there is no match.
    """
    occurrences = [
        box_scores.selectExpr("team", "true AS played"),
        matchups.selectExpr(
            "explode(array(team_home, team_away)) AS team", "false AS played"
        ),
        rosters.selectExpr("team", "false AS played"),
    ]
    names = materialize(
        union_all(occurrences)
        .dropna()
        .groupBy("team")
        .agg(
            F.count_if("played").alias("box_rows"),
            F.count_if(~F.col("played")).alias("mentions"),
        )
        .withColumn("plain", F.lower(F.trim("team")))
    )
    sort_key = F.struct((-F.col("box_rows")).alias("rarity"), "team")
    known = (
        names.filter("box_rows > 0")
        .groupBy("plain")
        .agg(F.min(sort_key).alias("spelling"))
    )
    unknown = names.select("plain").subtract(known.select("plain"))
    matches = known.withColumn("edits", F.lit(0)).unionByName(
        _find_best_match(unknown, known, max_edits)
    )
    return (
        skew_join(names, matches, ["plain"], "left")
        .selectExpr(
            "team", "box_rows", "mentions", "spelling.team AS suggested_team", "edits"
        )
        .filter("team IS DISTINCT FROM suggested_team")
    )


def candidate_pairs(
    names: DataFrame,
    candidates: DataFrame,
    max_edits: int,
    length: int = BLOCKING_KEY_LENGTH,
) -> DataFrame:
    """Generate candidate (`plain`, `offer`) pairs, including every pair within `max_edits`.

    Each input is a single column of distinct strings. Two strings within n edits become equal after
    deleting up to n characters from each, and so do their prefixes. Joining the distinct prefixes
    on these deletion variants therefore misses no match. Blocks with many strings on both sides are
    not paired directly but re-blocked with twice the prefix `length`.
    """
    sides = {
        side: df.toDF(side).withColumn(f"{side}_start", F.left(side, F.lit(length)))
        for side, df in (("plain", names), ("offer", candidates))
    }

    def build_blocking_keys(side: str) -> DataFrame:
        variants = F.array(f"{side}_start")
        for _ in range(max_edits):
            variants = F.array_distinct(
                F.flatten(F.transform(variants, _deletion_variants))
            )
        prefixes = (
            sides[side]
            .groupBy(f"{side}_start")
            .agg(F.count("*").alias(f"{side}_count"))
        )
        # The exploded keys are far larger than the input, so set the partition count explicitly.
        repartitioned = prefixes.repartition(get_shuffle_partitions(names.sparkSession))
        return repartitioned.withColumn("key", F.explode(variants)).withColumn(
            "key", F.xxhash64("key")
        )

    blocks = materialize(
        skew_join(*map(build_blocking_keys, sides), ["key"], "inner")
        .drop("key")
        .distinct()
    )
    # Keys per string grow quadratically with length, as does the block size worth re-blocking.
    is_oversized = F.least("plain_count", "offer_count") > max(1, length**2 // 4)
    pairs = blocks.filter(~is_oversized)
    oversized_blocks = blocks.filter(is_oversized)
    for side, df in sides.items():
        pairs = skew_join(df, pairs, [f"{side}_start"], "inner")
    if oversized_blocks.isEmpty():
        return pairs.select(*sides)
    sides_to_reblock = (
        skew_join(df, oversized_blocks, [f"{side}_start"], "semi").select(side)
        for side, df in sides.items()
    )
    return pairs.select(*sides).union(
        candidate_pairs(*sides_to_reblock, max_edits, 2 * length)
    )


def _find_best_match(unknown: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """Find the best known `spelling` within `max_edits` of each unknown normalised name."""
    candidates = known.withColumnRenamed("plain", "offer")
    matches = (
        candidate_pairs(unknown, candidates.select("offer"), max_edits)
        .withColumn("edits", F.levenshtein("plain", "offer", max_edits))
        .filter("edits >= 0")
    )
    return (
        skew_join(matches, candidates, ["offer"], "inner")
        .groupBy("plain")
        .agg(F.min(F.struct("edits", "spelling")).alias("best"))
        .select("plain", "best.*")
    )


def _deletion_variants(text: Column) -> Column:
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(
        positions, lambda position: F.overlay(text, F.lit(""), position, 1)
    )
