from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from ordermill.llm.language import (
    make_language_identifier,
    learn_profiles,
    median_scores,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "th er ON an re", "bb": "é ou le an ç", "cc": "ст ов на ко ЕН"}


def create_labelled_documents(spark, rows):
    languages = lit([language for _, language in rows]).cast("array<string>")
    return create_documents(spark, enumerate(text for text, _ in rows)).withColumn(
        "lang", languages[expr("int(doc_id)")]
    )


def predict_languages(spark, profiles, texts, **options):
    identify_language = make_language_identifier(spark, profiles, **options)
    predictions = collect_by_id(
        create_documents(spark, enumerate(texts)).select(
            "doc_id", identify_language("text")
        )
    )
    return [tuple(predictions[doc_id][0]) for doc_id in range(len(texts))]


def test_profiles_and_distances_match_brute_force(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, rng.randint(1, 60), SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES] * 15
    ]
    rows += [
        rows[0],
        *((text, "aa") for text in EDGE_CASE_TEXTS),
        ("zzz " * 99, None),
        ("123", "dd"),
    ]
    ngram_counts = {
        lang: [
            brute_force.count_character_ngrams(text)
            for text, label in rows
            if label == lang
        ]
        for lang in SYLLABLES
    }
    expected = {
        lang: brute_force.profile(sum(counts, Counter()), 60)
        for lang, counts in ngram_counts.items()
    }
    assert learn_profiles(create_labelled_documents(spark, rows), size=60) == expected

    def find_nearest_language(text):
        text_profile = brute_force.profile(brute_force.count_character_ngrams(text), 25)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else 60
                    )
                    for rank, ngram in enumerate(text_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected.items()
        )
        return (
            (lang, pytest.approx(1 - distance / (60 * len(text_profile))))
            if text_profile
            else ("und", 0)
        )

    texts = [text for text, _ in rows]
    assert predict_languages(spark, expected, texts, size=25) == list(
        map(find_nearest_language, texts)
    )


def test_long_text_is_profiled_and_classified_without_truncation(spark):
    rng = Random(1)
    aa_text, cc_text = (
        generate_text(rng, 1000, SYLLABLES[lang]) for lang in ("aa", "cc")
    )
    long_text = f"{aa_text} " * 100 + f"{cc_text} " * 300
    profiles = learn_profiles(
        create_labelled_documents(
            spark, [(aa_text, "aa"), (cc_text, "cc"), (long_text, "long")]
        ),
        size=100,
    )
    assert profiles.pop("long") == brute_force.profile(
        brute_force.count_character_ngrams(long_text), 100
    )
    assert predict_languages(spark, profiles, [long_text], size=100)[0][0] == "cc"


def test_ties_are_broken_alphabetically(spark):
    assert predict_languages(spark, {"y": ["a"], "x": ["a"]}, ["a", "李"], size=1) == [
        ("x", 1),
        ("x", 0),
    ]


def test_handles_empty_profiles_and_empty_input(spark):
    assert learn_profiles(create_labelled_documents(spark, [])) == {}
    assert predict_languages(spark, {}, ["words", None]) == [("und", 0)] * 2
    assert predict_languages(spark, {"x": ["a"]}, []) == []


def test_median_scores_are_exact(spark):
    rng = Random(5)
    sizes = {"odd": 3001, "even": 4000, "single": 1}
    scores = {lang: [rng.random() for _ in range(size)] for lang, size in sizes.items()}
    pairs = [(lang, score) for lang in scores for score in (*scores[lang], 0.0)] + [
        (None, 0.5),
        ("blank", 0.0),
    ]
    rows = [(doc_id, lang, repr(score)) for doc_id, (lang, score) in enumerate(pairs)]
    documents = create_small_dataframe(
        spark, rows, "doc_id long, lang string, text string"
    )
    medians = median_scores(
        documents, lambda text_col: struct(col(text_col).cast("double").alias("score"))
    )
    assert medians == {lang: median(values) for lang, values in scores.items()}
