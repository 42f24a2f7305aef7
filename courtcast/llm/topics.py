"""Unsupervised topic clustering: spherical k-means over hashed term counts, in pure Spark SQL.

Raw term vectors would cluster by language, so each document's vector is centered on the mean of
its language. Only the centroids are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.llm.columns import let, unique_column_name
from courtcast.operators.joins import skew_join
from courtcast.sources.scratch import materialize

NUM_TOPICS = 4
NUM_BUCKETS = 64
NUM_ITERATIONS = 6

_MIN_TERM_BYTES = 4


def hashed_term_vector(words: Column) -> Column:
    """Return the square root of the relative term frequency per bucket, ignoring short words."""
    # Encode each term as one character so that buckets can be counted with a string search.
    alphabet = F.split(F.lit("".join(map(chr, range(48, 48 + NUM_BUCKETS)))), "")

    def encode_term(word: Column) -> Column:
        bucket = F.pmod(F.hash(word), F.lit(NUM_BUCKETS))
        return F.when(F.octet_length(word) >= _MIN_TERM_BYTES, F.get(alphabet, bucket))

    def build_vector(encoded: Column) -> Column:
        def compute_weight(bucket_char: Column) -> Column:
            count = F.octet_length(encoded) - F.octet_length(
                F.replace(encoded, bucket_char)
            )
            return F.sqrt(count / F.greatest(F.octet_length(encoded), F.lit(1))).cast(
                "float"
            )

        return F.transform(alphabet, compute_weight)

    return let(F.concat_ws("", F.transform(words, encode_term)), build_vector)


@dataclass(frozen=True)
class TopicModel:
    """Per-language mean term vectors, and the topic centroids in the mean-centered space."""

    language_means: DataFrame
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, docs: DataFrame, vector_col: str, num_topics: int = NUM_TOPICS
    ) -> "TopicModel":
        """Cluster all rows from a random assignment. Requires `lang` and a `hashed_term_vector`."""
        by_language_df = docs.select(
            _language_join_key().alias("group"), F.col(vector_col).alias("vector")
        )
        means_df = materialize(_mean_vectors(by_language_df))
        centered_df, centered_col = _with_centered_vector(
            docs.select("lang", vector_col), vector_col, means_df
        )
        vectors_df = materialize(
            centered_df.select(_l2_normalize(F.col(centered_col)).alias("vector"))
        )
        cluster_id = F.pmod(F.hash("vector"), F.lit(num_topics))
        centroids = []
        for _ in range(NUM_ITERATIONS):
            cluster_means = sorted(
                _mean_vectors(vectors_df.withColumn("group", cluster_id)).collect()
            )
            centroids = [
                [x / (math.hypot(*mean) or 1) for x in mean]
                for _, mean in cluster_means
            ]
            cluster_id = _nearest_centroid(F.col("vector"), centroids)
        return cls(means_df, centroids)

    def label(self, docs: DataFrame, vector_col: str) -> DataFrame:
        """Replace `vector_col` with the nearest `topic`. Ties go to the first centroid."""
        centered_df, centered_col = _with_centered_vector(
            docs, vector_col, self.language_means
        )
        topic = F.format_string(
            "topic %d", _nearest_centroid(F.col(centered_col), self.centres)
        )
        return centered_df.withColumn("topic", topic).drop(vector_col, centered_col)


def _language_join_key() -> Column:
    """Wrap `lang` in an array to get a null-safe join key."""
    return F.array(F.col("lang").cast("string"))


def _with_centered_vector(
    docs: DataFrame, vector_col: str, means_df: DataFrame
) -> tuple[DataFrame, str]:
    join_key = unique_column_name(docs, "language")
    output_col = unique_column_name(docs, "departure")
    joined_df = skew_join(
        docs.withColumn(join_key, _language_join_key()),
        means_df.toDF(join_key, output_col),
        [join_key],
        "left",
    )
    return (
        joined_df.withColumn(
            output_col, F.zip_with(vector_col, output_col, lambda a, b: a - b)
        ).drop(join_key),
        output_col,
    )


def _mean_vectors(df: DataFrame) -> DataFrame:
    """Compute the mean `vector` per `group`, rounded so that row order does not affect it."""
    means_sql = ", ".join(
        f"round(sum(vector[{bucket}]) / count(*), 6)" for bucket in range(NUM_BUCKETS)
    )
    return df.groupBy("group").agg(F.expr(f"array({means_sql}) AS mean"))


def _l2_normalize(vector: Column) -> Column:
    norm = F.greatest(F.sqrt(_dot_product(vector, vector)), F.lit(1e-3))
    return let(
        norm, lambda scale: F.transform(vector, lambda x: (x / scale).cast("float"))
    )


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _nearest_centroid(vector: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid with the largest dot product."""
    centroid_array = F.from_json(F.lit(str(centroids)), "array<array<double>>")
    similarities = let(
        vector,
        lambda vec: F.transform(
            centroid_array, lambda centroid: _dot_product(vec, centroid)
        ),
    )
    return let(
        similarities, lambda scores: F.array_position(scores, F.array_max(scores))
    )
