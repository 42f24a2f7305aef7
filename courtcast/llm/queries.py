"""Queries that run the corpus operators with default settings on a directory of standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import chat, lexical_search, manifest, mixing, quality, warc
from courtcast.llm.columns import in_fold, or_empty
from courtcast.llm.decontamination import find_contamination
from courtcast.llm.html_text import extract_main_text
from courtcast.llm.language_model import train_language_model
from courtcast.llm.line_dedup import dedup_lines
from courtcast.llm.neighbours import build_index, search_index
from courtcast.llm.simhash import near_duplicate_groups
from courtcast.llm.substring_dedup import remove_repeated_passages
from courtcast.sources.scratch import materialize, new_scratch_path

# Sample half of the tokens, with flatter source and topic distributions and less English than a
# raw crawl.
MIX_TOKEN_SHARE = 0.5
MIX_TARGETS = {
    "topic": mixing.temperature_target(0.9),
    "lang": mixing.fixed_share_target({"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}),
    "source": mixing.temperature_target(0.5),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    scores = train_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), count=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets the threshold."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, training_labels(spark, data_dir)).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    size = F.octet_length("payload").cast("long")
    records = warc.read_archives(spark, path).withColumn("payload_bytes", size)
    summaries = materialize(records.drop("payload", "http_head", "url", "date"))
    return warc.resolve_revisits(summaries, "payload_bytes", "payload_digest").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and loss text."""
    formatted = F.col("formatted")
    newline = F.lit("\n")
    parsed = chat.format_conversations(turns).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        F.array_join(chat.extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


# The constants in `formatted_chars` are the lengths of the chat template's markers.
CONVERSATION_DIGESTS_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), ordered AS (
    SELECT *, row_number() OVER talk AS place, role = lag(role) OVER talk AS continues,
           CASE role WHEN 'assistant' THEN text ELSE '' END AS loss,
           len(regexp_extract_all(
               text, '<\\*(/?s>|\|im_(start|sep|next|end)\|>)|\[\\*/?INST\]')) AS escapes
    FROM filled WINDOW talk AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(length(loss))::BIGINT AS loss_chars,
       sha256(string_agg(loss, '' ORDER BY place)) AS loss_sha256,
       7 + sum(length(text) + escapes + if(continues, 11, 32 + length(role)))::BIGINT
           AS formatted_chars
FROM ordered GROUP BY conv_id
"""


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate for the target mix and its number of sampled copies."""
    docs = mixing.with_tokens_and_topic(
        read_table(spark, data_dir, "documents"), keep_text=False
    )
    doc_metadata = materialize(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mixing.calibrate_sampling_rates(doc_metadata, MIX_TARGETS, MIX_TOKEN_SHARE)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and return counts and a digest of the retained text."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_LOWER_CASED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
           string_split({_LOWER_CASED_TEXT_SQL}, chr(10)) AS lowered
    FROM documents
), keyed AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line,
           regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS position, unnest(words) AS word FROM docs
), ahead AS (
    SELECT doc_id, position, list(word) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), runs AS (
    SELECT doc_id, position, size, array_to_string(words[1:size], ' ') AS run
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(position, position + size)) AS hit
    FROM runs JOIN windows USING (run, size)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages, and return word counts and a digest of the retained words."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(or_empty("text"), r"\s{2,}|[\x09-\x0D]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS position, unnest(words) AS word
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM placed
), repeats AS (
    SELECT *, position + 19 <= n
        AND row_number() OVER (PARTITION BY run ORDER BY doc_id, position) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by lexical search score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(docs, benchmark, count=10)


BEST_MATCHES_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents) GROUP BY doc_id, term
), worths AS (
    SELECT doc_id, term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * docs // terms))) AS worth
    FROM counts, (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM counts)
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY sum(worth) DESC, doc_id)::INT
           AS rank, doc_id, sum(worth)::BIGINT AS score
FROM (SELECT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark) JOIN worths USING (term)
GROUP BY item_id, doc_id HAVING score > 0 QUALIFY rank <= 10
"""


def verify_against_manifest(docs: DataFrame) -> DataFrame:
    """Build a manifest of the documents, and verify each row's `copy_text` against it."""
    copy_leaf = manifest.leaf_digest([*manifest.LEAF_FIELDS[:-1], "copy_text"])
    doc_manifest = manifest.Manifest.of(
        docs.withColumn("copy_leaf", copy_leaf), keep=["copy_leaf"]
    )
    siblings = F.transform("witness", lambda step: F.concat(step.before, step.after))
    return (
        doc_manifest.witnesses()
        .withColumn("proof_sha256", F.sha2(F.array_join(siblings, ""), 256))
        .withColumn(
            "folded_root",
            manifest.compute_root_from_witness(F.col("copy_leaf"), F.col("witness")),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop("copy_leaf", "witness")
    )
