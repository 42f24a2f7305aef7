"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes the previous stage's output and the directory that also contains the `labels` and
`benchmark` tables. All stages except the last preserve their input columns, regardless of name.
Every stage processes texts without truncation and treats null text as empty. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import mixing, quality
from courtcast.llm.columns import apply_with_temp_columns
from courtcast.llm.decontamination import drop_contaminated
from courtcast.llm.line_dedup import dedup_lines
from courtcast.llm.queries import (
    MIX_TARGETS,
    MIX_TOKEN_SHARE,
    read_table,
    training_labels,
)
from courtcast.llm.simhash import drop_near_duplicates
from courtcast.sources.scratch import materialize

# Maximum number of randomly sampled labels used to train the quality classifier.
QUALITY_TRAINING_EXAMPLES = 50_000

# Matches a line long enough to be eligible for line deduplication.
_DEDUP_LINE_PATTERN = r"\S[^\n]{8,}\S"


def filter_quality(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    examples: int = QUALITY_TRAINING_EXAMPLES,
) -> DataFrame:
    """Train a classifier on up to `examples` labelled documents and drop the rows it rejects.

    Each row is classified on its text alone, including duplicate rows and rows with a null id.
    """
    labels = training_labels(spark, sf_dir).select("doc_id", "quality").dropna()
    sampled_labels = materialize(
        labels.orderBy(F.xxhash64("doc_id"), "quality").limit(examples)
    )
    labelled_docs = docs.join(F.broadcast(sampled_labels), "doc_id", "semi")
    model = quality.fit_quality_model(
        quality.compute_document_stats(labelled_docs), sampled_labels
    )
    return quality.filter_by_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in the document with the smallest id, and drop leftover stubs.

    A stub is a document that lost all its eligible lines, so SimHash could no longer detect it as
    a duplicate. Rows sharing an id count as one document and are not deduplicated against each other.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        is_stub = (F.col("n_dropped") > 0) & ~F.col("text").rlike(_DEDUP_LINE_PATTERN)
        deduped_df = dedup_lines(df).filter(~is_stub)
        return deduped_df.withColumn("n_chars", F.length("text").cast("long"))

    return apply_with_temp_columns(docs, ["n_lines", "n_dropped"], deduplicate)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows are kept once, as are rows with a null id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage, regardless of ids or duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mix, adding `rate`, `target_gap`, `copy` and, if missing, `topic`.

    Sampling hashes the id, so duplicate rows share a random value, as do all rows with a null id.
    """

    def sample(df: DataFrame) -> DataFrame:
        annotated = mixing.with_tokens_and_topic(df)
        return mixing.explode_copies(
            mixing.calibrate_sampling_rates(annotated, MIX_TARGETS, MIX_TOKEN_SHARE)
        )

    return apply_with_temp_columns(docs, ["n_tokens", "copies"], sample)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
