"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its result is
checkpointed as Parquet to shared storage, so losing an executor only requires recomputing part of one stage.
All stages except the last preserve their input columns. Empty input produces empty output, and rows with the
same id and text are kept or dropped together.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, map_from_arrays, when

from ordermill.llm import decontamination, jaccard, language, packing
from ordermill.llm.frames import read_table, spread, store, sanitize_text
from ordermill.llm.pii.detection import make_redactor
from ordermill.llm.pii.labelling import label_by_patterns
from ordermill.llm.pii.training import train_tagger
from ordermill.operators.materialize import release
from ordermill.session import build_session

# Random letters and unknown languages in a known script score about 0.2 to 0.35, and known languages about 0.9.
MIN_LANGUAGE_SCORE = 0.4
# Below SHORT_TEXT_LETTERS letters those ranges overlap, so only an unknown script can be detected reliably.
MIN_SCRIPT_SCORE = 0.1
SHORT_TEXT_LETTERS = 30


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Short texts only need to be in a known script. For low-scoring languages, such as those whose script has
    thousands of characters, the threshold is lowered to half the language's median score. If no row has a language
    label, no profiles can be learned and every text containing a letter is kept.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identify_language = language.make_language_identifier(spark, profiles)
    medians = language.median_scores(docs, identify_language)
    thresholds = [
        min(max(medians.get(lang, 1) / 2, MIN_SCRIPT_SCORE), MIN_LANGUAGE_SCORE)
        for lang in profiles
    ]
    prediction = identify_language("text")
    lang_threshold = map_from_arrays(lit(list(profiles)), lit(thresholds))[
        prediction["lang"]
    ]
    is_long = sanitize_text().rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{SHORT_TEXT_LETTERS}}}")
    return spread(docs).filter(
        prediction["score"] >= when(is_long, lang_threshold).otherwise(MIN_SCRIPT_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content overlapping the benchmark."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text becomes an empty string."""
    redact = make_redactor(spark, train_tagger(label_by_patterns(docs)))
    return (
        spread(docs)
        .withColumn("text", redact("text"))
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then assign each chunk a position in a 2048-token sequence."""
    return packing.pack(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new path for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.folder)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
