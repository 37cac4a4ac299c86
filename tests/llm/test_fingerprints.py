import math
import re
from collections import Counter
from itertools import combinations
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import expr

from ordermill.llm import fingerprints
from ordermill.llm.fingerprints import (
    Lexicon,
    format_signatures,
    compute_fingerprints,
    signature_similarity,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    mutate_text,
    generate_text,
    is_jvm_only_plan,
    read_sample_column,
)


def test_signatures_match_iff_terms_in_idf_range_match(spark):
    random = Random(0)
    topics = [generate_text(random, 12).split() for _ in range(12)]
    texts = {
        n: f"The {' '.join(random.sample(topics[n % 12], 12 - (n % 5 == 0)))} OF typo{n} {topics[n % 12][0].upper()}"
        for n in range(60)
    }
    idf_range = (1.0, 3.5)
    terms = {n: set(re.findall(r"\w+", text.lower())) for n, text in texts.items()}
    doc_frequencies = Counter(
        term for doc_terms in terms.values() for term in doc_terms
    )
    lexicon_terms = {
        term
        for term, count in doc_frequencies.items()
        if idf_range[0] <= math.log(60 / count) <= idf_range[1]
    }

    documents = create_documents(spark, texts)
    lexicon = Lexicon.of(documents, idf_range)
    result = compute_fingerprints(documents, lexicon)
    full_signatures = {
        n: signatures[0] for n, (signatures,) in collect_by_id(result).items()
    }
    assert lexicon.size == len(lexicon_terms) + 1
    assert 12 < len(set(full_signatures.values())) < 30
    assert all(
        (full_signatures[a] == full_signatures[b])
        == (terms[a] & lexicon_terms == terms[b] & lexicon_terms)
        for a, b in combinations(texts, 2)
    )
    assert is_jvm_only_plan(result)


def test_similarity_decreases_with_more_edits(spark, medium_shop):
    random = Random(1)
    corpus = read_sample_column(medium_shop)
    originals = [
        text
        for text in corpus.values()
        if 1000 < len(text) < 3000 and len(set(text.split())) > 100
    ][:60]
    variants = [
        originals,
        *([mutate_text(random, text, n) for text in originals] for n in (4, 150)),
        originals[::-1],
    ]
    texts = {
        100 * variant_id + n: text
        for variant_id, variant in enumerate(variants)
        for n, text in enumerate(variant)
    }

    fingerprints_df = compute_fingerprints(
        create_documents(spark, texts), Lexicon.of(create_documents(spark, corpus))
    )
    pairs = fingerprints_df.toDF("original", "first").join(
        fingerprints_df, expr("doc_id % 100 = original")
    )
    scores = collect_by_id(
        pairs.select("doc_id", signature_similarity("first", "signatures"))
    )
    exact_score, near_score, partial_score, unrelated_score = (
        mean(scores[100 * variant_id + n][0] for n in range(60))
        for variant_id in range(4)
    )
    assert (
        exact_score == 1
        and near_score > 0.6
        and 0.03 < partial_score < 0.3
        and unrelated_score < 0.01
    )


def test_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (50, "x y z"), (50, "x y z")]
    documents = create_documents(spark, rows)
    fingerprints_by_id = collect_by_id(
        compute_fingerprints(documents, Lexicon.of(documents)).select(
            "doc_id", format_signatures("signatures")
        )
    )
    assert fingerprints_by_id.keys() == dict(rows).keys()
    for (a, text_a), (b, text_b) in combinations(rows, 2):
        assert (fingerprints_by_id[a] == fingerprints_by_id[b]) == (
            (text_a or "") == (text_b or "")
        )


def test_very_long_texts_are_not_truncated(spark):
    prefix = "one two three " + "the " * 500_000
    documents = create_documents(
        spark, {1: prefix + "four", 2: prefix, 3: "Four, three, two, the one", 4: "the"}
    )
    fingerprints_by_id = collect_by_id(
        compute_fingerprints(documents, Lexicon.of(documents, (0.1, 9)))
    )
    assert fingerprints_by_id[3] == fingerprints_by_id[1] != fingerprints_by_id[2]


def test_empty_table_has_no_fingerprints(spark):
    empty_df = create_documents(spark, [])
    assert compute_fingerprints(empty_df, Lexicon.of(empty_df)).count() == 0
    assert (
        compute_fingerprints(
            create_documents(spark, {1: "a b c"}), Lexicon.of(empty_df)
        ).count()
        == 1
    )


def test_fingerprints_match_with_and_without_lexicon_broadcast(
    spark, spark_at_scale, small_shop, monkeypatch
):
    def collect_fingerprints(session):
        documents = create_documents(session, read_sample_column(small_shop))
        return collect_by_id(compute_fingerprints(documents, Lexicon.of(documents)))

    expected = collect_fingerprints(spark)
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert collect_fingerprints(spark_at_scale) == expected


def test_similarity_ignores_signatures_null_on_both_sides(spark):
    pair = create_small_dataframe(
        spark,
        [([1, 2, None, None, 5], [9, 2, None, 4])],
        "a array<long>, b array<long>",
    )
    assert pair.select(signature_similarity("a", "b")).first()[0] == pytest.approx(
        1 / 4
    )


@pytest.mark.parametrize("changes", [0, 1, 8])
def test_similarity_is_stable_when_one_third_of_rows_are_duplicates(
    spark, medium_shop, changes
):
    random = Random(2)
    corpus = read_sample_column(medium_shop)
    original, *unrelated_texts = [
        text
        for text in corpus.values()
        if 1500 < len(text) < 3000 and len(set(text.split())) > 150
    ]
    # The duplicates and spliced texts are synthetic test data.
    duplicates = [
        mutate_text(random, original, changes) for _ in range(len(corpus) // 2)
    ]
    spliced_texts = [
        original[: len(original) // 2] + text[: len(original) // 2]
        for text in unrelated_texts
    ]
    variants = [duplicates[:40], spliced_texts[:40], unrelated_texts[:40]]
    texts = {
        100 * variant_id + n: text
        for variant_id, variant in enumerate(variants)
        for n, text in enumerate(variant)
    }

    def compute_mean_similarities(training_texts):
        lexicon = Lexicon.of(create_documents(spark, enumerate(training_texts)))
        fingerprints_df = compute_fingerprints(create_documents(spark, texts), lexicon)
        pairs = fingerprints_df.crossJoin(
            compute_fingerprints(create_documents(spark, {0: original}), lexicon).toDF(
                "original", "first"
            )
        )
        scores = collect_by_id(
            pairs.select("doc_id", signature_similarity("first", "signatures"))
        )
        return [
            mean(scores[100 * variant_id + n][0] for n in range(40))
            for variant_id in range(3)
        ]

    near_score, partial_score, unrelated_score = compute_mean_similarities(
        [*corpus.values(), *duplicates]
    )
    assert [near_score, partial_score] == pytest.approx(
        compute_mean_similarities(corpus.values())[:2], rel=0.1
    )
    assert unrelated_score < 0.01 and 0.03 < partial_score < 0.3 < near_score


@pytest.mark.parametrize("kind", ["common", "rare"])
def test_falls_back_to_all_terms_when_none_are_in_lexicon(spark, kind):
    def generate_words(stem, count=100):
        return " ".join(f"{stem}x{n}" for n in range(count))

    lexicon = Lexicon.of(
        create_documents(
            spark,
            {n: f"{generate_words('common')} {generate_words(n)}" for n in range(50)},
        )
    )
    texts = {
        1: generate_words(kind),
        2: generate_words(kind).upper(),
        3: generate_words(kind, 99),
        4: f"{generate_words(kind, 3)} {generate_words('other')}",
    }
    fingerprints_df = compute_fingerprints(create_documents(spark, texts), lexicon)
    pairs = fingerprints_df.crossJoin(
        fingerprints_df.filter("doc_id = 1").toDF("original", "first")
    )
    scores = collect_by_id(
        pairs.select("doc_id", signature_similarity("first", "signatures"))
    )
    assert lexicon.size == 1
    assert scores[2][0] == 1 and 0.6 < scores[3][0] < 1 and scores[4][0] < 0.1
