"""Sample a corpus so that its tokens meet target shares in several dimensions at once.

Documents are aggregated into *cells*, one per combination of values such as source, language and
topic. Iterative proportional fitting (raking) then scales the cells' token weights to each
dimension's targets in turn. Everything is a DataFrame expression, and the cells are never collected
to the driver.
"""

import itertools
import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from courtcast.llm.columns import or_empty, unique_column_name
from courtcast.llm.topics import NUM_TOPICS, TopicModel, hashed_term_vector
from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize

# Maps a dimension value and its share of the corpus's tokens to a target weight.
# Weights are normalised to sum to 1 over the values present in the corpus.
Target = Callable[[Column, Column], Column]

TOLERANCE = 1e-4
MAX_SWEEPS = 30


def fixed_share_target(target_shares: Mapping[str, float]) -> Target:
    """Build a target from fixed shares. Unlisted values default to their current share."""

    def get_weight(value: Column, share: Column) -> Column:
        overrides = (
            F.when(value == name, float(target_share))
            for name, target_share in target_shares.items()
        )
        return F.coalesce(*overrides, share)

    return get_weight


def temperature_target(exponent: float, rare_share: float = 0.001) -> Target:
    """Build a target that flattens the distribution by raising each share to a power below 1.

    Upsampling is capped at the factor for `rare_share`, so very rare values are not repeated
    excessively.
    """
    return lambda _, share: share * F.pow(
        F.greatest(share, F.lit(rare_share)), exponent - 1
    )


def with_tokens_and_topic(
    docs: DataFrame, topics: int = NUM_TOPICS, keep_text: bool = True
) -> DataFrame:
    """Add `n_tokens`, the whitespace-delimited word count, and a learnt `topic` if there is none.

    Texts are never truncated. If `keep_text` is false, `text` is read only once and then dropped.
    """
    words_col = unique_column_name(docs, "words")
    features_col = unique_column_name(docs, "profile")
    words = F.regexp_extract_all(F.lower(or_empty("text")), F.lit(r"\S+"), 0)
    tokenized = docs.withColumn(words_col, words).withColumn(
        "n_tokens", F.size(words_col).cast("long")
    )
    if "topic" in map(str.lower, docs.columns):
        return (
            tokenized.drop(words_col)
            if keep_text
            else tokenized.drop(words_col, "text")
        )

    vectorized = tokenized.withColumn(
        features_col, hashed_term_vector(F.col(words_col))
    ).drop(words_col)
    features = materialize(
        vectorized.select("lang", features_col)
        if keep_text
        else vectorized.drop("text")
    )
    return TopicModel.fit(features, features_col, topics).label(
        vectorized if keep_text else features, features_col
    )


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 42,
    max_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Add each row's sampling `rate` and its number of sampled `copies`.

    `docs` must have `doc_id`, `n_tokens` and a column for each key of `targets`. In expectation the
    sample holds `token_share` of all tokens, distributed according to the targets. A rate of up to
    1 is the inclusion probability. Cells with too few tokens are oversampled: a rate of 1.3 gives
    one copy, plus a second with probability 0.3. Sampling is based on a hash of the id, so it is
    deterministic across task retries and duplicate rows.

    Null is treated as a regular dimension value, and null token counts as 0. Cells without tokens
    have rate 0. Every row also gets `target_gap`, the largest relative change in the last sweep. If
    the targets conflict, the gap is still above `TOLERANCE` after `max_sweeps`, a warning is
    issued, and only the last dimension matches its targets exactly.
    """
    # Wrap the values in arrays to make the join keys null-safe.
    join_keys = {
        unique_column_name(docs, f"key{i}"): name for i, name in enumerate(targets)
    }
    keyed_docs = docs.withColumns(
        {key: F.array(F.col(join_keys[key]).cast("string")) for key in join_keys}
    )
    cells = (
        keyed_docs.groupBy(*join_keys)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    fitted, gap = _rake(
        cells,
        {key: targets[join_keys[key]] for key in join_keys},
        token_share,
        max_sweeps,
    )

    rates = fitted.select(*join_keys, (F.col("weight") / F.col("tokens")).alias("rate"))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    return (
        skew_join(keyed_docs.drop("rate"), rates, list(join_keys), "left")
        .drop(*join_keys)
        .withColumn("rate", F.coalesce("rate", F.lit(0.0)))
        .withColumn("copies", F.floor(F.col("rate") + uniform_draw))
        .withColumn("target_gap", F.lit(gap))
    )


def explode_copies(calibrated: DataFrame) -> DataFrame:
    """Repeat each row from `calibrate_sampling_rates` `copies` times, numbered by `copy` from 1."""
    sampled = calibrated.filter("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _rake(
    cells: DataFrame, targets: Mapping[str, Target], token_share: float, max_sweeps: int
) -> tuple[DataFrame, float]:
    """Fit each cell's `weight`, in tokens, and return the cells and the remaining gap."""
    cells = materialize(
        cells.withColumn("weight", F.col("tokens") * float(token_share))
    )
    total_tokens = cells.select(F.sum("tokens")).first()[0]
    if not total_tokens:
        return cells, 0.0
    target_marginals = {
        key: _compute_target_marginals(
            cells, key, targets[key], total_tokens, token_share
        )
        for key in targets
    }

    gaps = dict.fromkeys(targets, 1.0)
    for key in itertools.islice(itertools.cycle(targets), max_sweeps * len(targets)):
        cells, gaps[key] = _scale_to_marginals(cells, key, target_marginals[key])
        if max(gaps.values()) <= TOLERANCE:
            break
    else:
        warnings.warn(
            f"The targets are still up to {max(gaps.values()):.2%} apart", stacklevel=3
        )
    return cells, max(gaps.values())


def _scale_to_marginals(
    cells: DataFrame, key: str, target_marginals: DataFrame
) -> tuple[DataFrame, float]:
    """Return the cells scaled to one dimension's marginals, and the largest relative change."""
    combined = cells.select(key, "weight").unionByName(
        target_marginals, allowMissingColumns=True
    )
    factor = F.coalesce(F.try_divide(F.sum("goal"), F.sum("weight")), F.lit(1.0))
    observation = Observation()
    scaled = materialize(
        skew_join(
            cells, combined.groupBy(key).agg(factor.alias("factor")), [key], "inner"
        )
        .observe(observation, F.max(F.abs(F.col("factor") - 1)).alias("largest"))
        .withColumn("weight", F.col("weight") * F.col("factor"))
        .drop("factor")
    )
    return scaled, observation.get["largest"]


def _compute_target_marginals(
    cells: DataFrame, key: str, target: Target, total_tokens: int, token_share: float
) -> DataFrame:
    """Compute the sample's target token count for each value of one dimension."""
    weight = target(F.col(key)[0], F.sum("tokens") / total_tokens)
    weights = materialize(cells.groupBy(key).agg(weight.alias("goal")))
    min_weight, total_weight = weights.select(F.min("goal"), F.sum("goal")).first()
    if min_weight < 0 or not total_weight:
        raise ValueError(
            "Target weights must not be negative, and some value must have one"
        )
    return weights.withColumn(
        "goal", F.col("goal") * (total_tokens * token_share / total_weight)
    )
