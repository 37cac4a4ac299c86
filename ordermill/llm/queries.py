"""Corpus jobs that run on a folder containing the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each job returns a row for every document or page, with digests in place of texts and long lists. Models are
evaluated on a held-out fold assigned by id; rows with a null id belong to no fold and are only used for prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from ordermill.llm import (
    decontamination,
    jaccard,
    language,
    packing,
    quality,
    repeats,
    url_filter,
)
from ordermill.llm.frames import read_table, spread
from ordermill.llm.pii.detection import make_pii_detector
from ordermill.llm.pii.labelling import label_by_patterns
from ordermill.llm.pii.patterns import KINDS
from ordermill.llm.pii.training import train_tagger
from ordermill.llm.token_counts import count_tokens

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Hostnames containing any of these words are added to the blocklist.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 512


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the regex matches along with all detected spans."""
    documents = read_table(spark, folder, "documents")
    detect_pii = make_pii_detector(spark, train_tagger(label_by_patterns(documents)))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_pattern_matches(kind: str) -> Column:
        return size(
            F.filter("found", lambda span: span.by_pattern & (span.kind == kind))
        ).cast("long")

    detections_df = spread(documents).select(
        "doc_id", detect_pii("text").alias("found")
    )
    return detections_df.select(
        "doc_id",
        *(count_pattern_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(F.filter("found", lambda span: span.by_pattern)), 256).alias(
            "base_sha256"
        ),
        format_spans("found").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    verdicts_df = url_filter.classify_urls(
        pages, rules_df, url_filter.build_keyword_blocklist(pages, BLOCKED_WORDS)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, folder: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences, returning each chunk's position and a checksum of its token ids."""
    chunks_df = packing.tokenize_and_chunk(
        read_table(spark, folder, "documents"), vocabulary_path
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return repeats.remove_duplicate_spans(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(3) == 1
    language_udf = language.make_language_identifier(
        spark, language.learn_profiles(documents.filter(~held_out))
    )
    predictions_df = spread(documents).select(
        "doc_id", held_out.alias("held_out"), language_udf("text").alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a classifier trained on four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    score_udf = quality.make_quality_scorer(
        spark, quality.train_classifier(documents, labels)
    )
    scored_df = spread(documents).select(
        "doc_id", held_out.alias("held_out"), score_udf("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, folder: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed a 512-token context window."""
    counts_df = count_tokens(read_table(spark, folder, "documents"), vocabulary_path)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
