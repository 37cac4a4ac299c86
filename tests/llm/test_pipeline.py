"""All texts and the email address are synthetic test data."""

from base64 import b64encode
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from ordermill.sources.tables import create_small_dataframe, write_parquet
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    create_documents,
    mutate_text,
    generate_text,
    read_sample_column,
)
from tests.support import rows_of

_RANDOM = Random(0)
ORIGINAL, QUESTION, LETTER, PLAIN = (
    generate_text(_RANDOM, num_words) for num_words in (200, 20, 50, 80)
)
ROWS = [
    (None, generate_text(_RANDOM, 40)),
    (1, ORIGINAL),
    (2, mutate_text(_RANDOM, ORIGINAL, 1)),
    (3, ORIGINAL),
    (4, f"{generate_text(_RANDOM, 100)} {QUESTION}"),
    (5, f"{LETTER} ana@example.org"),
    *(
        (doc_id, text)
        for doc_id, text in enumerate([None, "", "12 34 !", "李小龙，你好。"], 6)
    ),
    (10, PLAIN),
    (10, PLAIN),
    (11, f"{generate_text(_RANDOM, 100_000)} {QUESTION}"),
]
DROPPED_IDS_BY_STAGE = {
    "language": {6, 7, 8, 9},
    "near_duplicates": {2, 3},
    "decontamination": {4},
}


def write_corpus(spark, data_dir, rows):
    write_parquet(
        create_small_dataframe(spark, [(1, QUESTION)], "item_id long, text string"),
        f"{data_dir}/benchmark.parquet",
    )
    metadata_columns = {
        "lang": expr("if(doc_id <> 9, 'en', NULL)"),
        "source": lit("web"),
        "n_chars": length("text"),
    }
    return write_parquet(
        create_documents(spark, rows).withColumns(metadata_columns),
        f"{data_dir}/documents.parquet",
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_drops_only_expected_documents(spark, tmp_path, name, stage):
    documents = write_corpus(spark, tmp_path, ROWS)
    result = stage(spark, documents, str(tmp_path))
    retained = result.filter("piece = 0") if name == "packing" else result
    assert name == "packing" or result.columns == documents.columns
    assert rows_of(retained.select("doc_id")) == [
        (doc_id,)
        for doc_id, _ in ROWS
        if doc_id not in DROPPED_IDS_BY_STAGE.get(name, ())
    ]
    if name == "personal_data":
        assert rows_of(result.filter("doc_id = 5").select("text", "n_chars")) == [
            (f"{LETTER} <EMAIL>", len(LETTER) + 8)
        ]


def test_sequences_match_filtered_and_redacted_documents(spark, tmp_path):
    rows = list(dict.fromkeys(ROWS))
    write_corpus(spark, tmp_path, rows)
    expected = {
        doc_id: text
        for doc_id, text in rows
        if doc_id not in set().union(*DROPPED_IDS_BY_STAGE.values())
    } | {5: f"{LETTER} <EMAIL>"}

    restored = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        restored.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert restored == {
        doc_id: [*token_ids(text), 0] for doc_id, text in expected.items()
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_language_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark, tmp_path):
    documents = write_corpus(spark, tmp_path, ROWS).withColumn(
        "lang", lit(None).cast("string")
    )
    retained = corpus_pipeline.keep_known_languages(spark, documents, str(tmp_path))
    assert rows_of(retained.select("doc_id")) == [
        (doc_id,) for doc_id, _ in ROWS if doc_id not in (6, 7, 8)
    ]


def run_language_filter(spark, rows):
    documents = create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    return {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, documents, "")
        .select("doc_id")
        .collect()
    }


def test_language_filter_drops_gibberish_and_unknown_languages_but_keeps_short_texts(
    spark, small_shop
):
    rng = Random(1)
    languages = read_sample_column(small_shop, "lang")
    valid_rows = [
        (doc_id, text, languages[doc_id])
        for doc_id, text in read_sample_column(small_shop).items()
        if any(map(str.isalpha, text))
    ]
    valid_rows += [(-1, "Jazz quiz", None), (-2, "OK", None)]
    # Synthetic data: random words, base64-encoded random bytes, a Polish sentence and a Finnish sentence.
    unknown_language_rows = [
        (
            -3,
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(200)),
            "en",
        ),
        (-4, b64encode(rng.randbytes(900)).decode(), "en"),
        (
            -5,
            "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku na pyszną kolację.",
            None,
        ),
        (
            -6,
            "Eilen illalla menimme ystävien kanssa pieneen ravintolaan, jossa söimme hyvää kalakeittoa.",
            None,
        ),
    ]
    assert run_language_filter(spark, valid_rows + unknown_language_rows) == {
        doc_id for doc_id, _, _ in valid_rows
    }


def test_language_filter_keeps_known_language_with_large_character_set(spark):
    rng = Random(2)
    characters = [chr(0x4E00 + n) for n in range(3000)]
    weights = [1 / (rank + 1) for rank in range(3000)]
    rows = [
        (doc_id, "".join(rng.choices(characters, weights, k=120)), "zh")
        for doc_id in range(200)
    ]
    assert run_language_filter(spark, rows) == set(range(200))
