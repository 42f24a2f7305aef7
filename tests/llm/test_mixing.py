import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "topic": "string",
}


def make_metadata_df(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA | {"n_tokens": "bigint"}, rows)


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return totals


def test_sampling_rates_and_sample_match_target_marginals(spark):
    rng = random.Random(0)
    rows = []
    for doc_id in range(20_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["en", "de"] + ["en"] * (source == "web"))
        rows.append((doc_id, source, lang, rng.choice("xxy"), rng.randint(1, 50)))
    targets = {
        "source": mixing.temperature_target(0.5),
        "lang": mixing.fixed_share_target({"en": 0.3, "de": 0.7, "absent": 0.5}),
        "topic": mixing.temperature_target(0),
    }
    calibrated_df = mixing.calibrate_sampling_rates(
        add_conflicting_columns(make_metadata_df(spark, rows)), targets, 0.5
    )
    assert "Python" not in get_physical_plan(calibrated_df)
    result = calibrated_df.collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result[:9])

    source_tokens = sum_tokens_by(result, "source", None)
    normalizer = sum(np.sqrt(list(source_tokens.values())))
    target_shares = {
        "source": {
            source: tokens**0.5 / normalizer for source, tokens in source_tokens.items()
        },
        "lang": {"en": 0.3, "de": 0.7},
        "topic": {"x": 0.5, "y": 0.5},
    }
    for dimension, shares in target_shares.items():
        expected = {
            value: share * source_tokens.total() / 2 for value, share in shares.items()
        }
        assert sum_tokens_by(result, dimension, "rate") == pytest.approx(
            expected, rel=1e-3
        )
        assert sum_tokens_by(result, dimension, "copies") == pytest.approx(
            expected, rel=0.05
        )

    # Raking applies one factor per dimension, so the topic rate ratio is the same in every stratum.
    rates = {(row.source, row.lang, row.topic): row.rate for row in result}
    ratios = [
        rates[s, lang, "y"] / rates[s, lang, "x"]
        for s in source_tokens
        for lang in ("en", "de")
    ]
    assert ratios == pytest.approx([ratios[0]] * 6) and max(rates.values()) > 1
    sample = mixing.explode_copies(calibrated_df).select("doc_id", "copy").collect()
    assert sorted(sample) == sorted(
        (r.doc_id, n + 1) for r in result for n in range(r.copies)
    )


def test_conflicting_targets_warn_and_edge_case_rows_get_rates(spark):
    rows = [(1, "a", "en", "x", 10)] * 2 + [
        (None, "b", "de", "x", 20),
        (3, "c", None, None, None),
    ]
    targets = {
        "lang": mixing.fixed_share_target({"en": 0.9, "de": 0.1}),
        "source": mixing.temperature_target(0),
    }
    with pytest.warns(UserWarning, match="apart"):
        result = mixing.calibrate_sampling_rates(
            make_metadata_df(spark, rows), targets, 1.0, max_sweeps=2
        ).collect()
    assert sorted((row.source, row.copies) for row in result) == list(
        zip("aabc", (1, 1, 1, 0))
    )
    assert [row.target_gap for row in result] == pytest.approx([4.0] * 4)


def test_adds_token_count_and_topic_and_preserves_existing_topic(spark):
    docs = add_conflicting_columns(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    inferred_df = mixing.with_tokens_and_topic(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    provided_df = mixing.with_tokens_and_topic(docs.withColumn("topic", F.lit("sport")))
    assert "Python" not in get_physical_plan(inferred_df)
    for enriched_df, prefix in ((inferred_df, "topic "), (provided_df, "sport")):
        rows = enriched_df.orderBy("doc_id").collect()
        assert [r.n_tokens for r in rows] == [
            len((t or "").encode().split()) for t in EDGE_CASE_TEXTS
        ]
        assert all(
            row.topic.startswith(prefix) for row in rows
        ) and preserves_conflicting_columns(rows)


def test_inferred_topics_cluster_by_subject_not_language(spark):
    rng = random.Random(0)

    def make_text(*vocabularies):
        return " ".join(
            f"{rng.choice(vocabularies)}{rng.randrange(12)}" for _ in range(150)
        )

    strata = [
        (lang, subject)
        for lang in ("english", "german")
        for subject in ("goal", "atom")
    ]
    rows = [
        (lang, subject, make_text(lang, lang, subject)) for lang, subject in strata * 40
    ]
    docs = make_df(spark, dict.fromkeys(["lang", "subject", "text"], "string"), rows)
    topics_df = (
        mixing.with_tokens_and_topic(docs, topics=2)
        .select("subject", "topic")
        .distinct()
    )
    assert sorted(row.topic for row in topics_df.collect()) == ["topic 1", "topic 2"]


def test_empty_table(spark):
    assert (
        mixing.calibrate_sampling_rates(
            make_metadata_df(spark, []), {"lang": mixing.temperature_target(0.5)}, 1
        ).count()
        == 0
    )
