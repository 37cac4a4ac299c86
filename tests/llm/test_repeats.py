from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import repeats
from ordermill.llm.repeats import remove_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    mutate_text,
    generate_text,
)


def assert_matches_brute_force(spark, texts, width=50):
    actual = collect_by_id(
        remove_duplicate_spans(create_documents(spark, texts), width)
    )
    for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
        texts, width
    ).items():
        assert actual.pop(doc_id) == (
            len((texts[doc_id] or "").encode()),
            spans,
            retained_bytes,
        ), doc_id
    assert not actual


def test_minimum_duplicate_span_is_50_bytes(spark):
    passage = generate_text(Random(0), 30)[:50]
    texts = {
        -7: f"<{passage}><{passage}>",
        2: f"[{passage}]",
        3: f"({passage[:49]})",
        4: passage[:25],
        5: passage[25:],
    }
    actual = collect_by_id(
        remove_duplicate_spans(create_documents(spark, texts, parts=1)).select(
            "doc_id", "kept"
        )
    )
    assert actual == {
        doc_id: (text.encode(),) for doc_id, text in {**texts, 2: "[]"}.items()
    }


@pytest.mark.parametrize("width", [8, 13, 16, 50, 300])
def test_near_duplicate_texts_match_brute_force(spark, width):
    rng = Random(width)
    originals = [
        generate_text(rng, rng.randint(1, 400), "é ß 李 a b") for _ in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            mutate_text(rng, rng.choice(originals), rng.randint(0, 6))
            for _ in range(150)
        ),
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(20)]
    assert_matches_brute_force(
        spark,
        dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True)),
        width,
    )


def test_handles_skew_from_frequent_passage_and_duplicate_text(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(repeats, "RUNS_PER_BUCKET", 30)
    rng = Random(1)
    passage = generate_text(rng, 14)
    duplicate_text = generate_text(rng, 40)
    text_factories = (
        lambda: duplicate_text,
        lambda: generate_text(rng, 20),
        lambda: f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}",
    )
    assert_matches_brute_force(
        spark_at_scale, {doc_id: text_factories[doc_id % 3]() for doc_id in range(2400)}
    )


def test_handles_frequent_phrase_shorter_than_window(spark):
    rng = Random(4)
    phrase = generate_text(rng, 20)[:45]
    texts = [
        f"{rng.randbytes(200).hex()}{phrase}{rng.randbytes(200).hex()}"
        for _ in range(6000)
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)))


def test_windows_at_hot_passage_boundaries_are_evenly_distributed():
    rng, sorter = Random(1), repeats._WindowSorter(50)
    passage = generate_text(rng, 14)
    texts = [
        f"{rng.randbytes(20).hex()}{passage}{rng.randbytes(20).hex()}"
        for _ in range(3000)
    ]
    documents = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (key_stats,) = sorter.census(documents)
    hot_keys = key_stats["keys"][0][key_stats["loads"][0] > 20].view(np.uint64)

    for known_hot_keys, max_count_range in (
        (hot_keys[:0], range(2000, 3001)),
        (hot_keys, range(21)),
    ):
        (runs,) = sorter.to_sort(known_hot_keys, documents)
        assert (
            np.unique(sorter.first_digits(runs), return_counts=True)[1].max()
            in max_count_range
        )


def test_handles_long_texts(spark):
    rng = Random(2)
    long_text = rng.randbytes(1_200_000).hex()
    texts = {
        1: "a" * 60,
        2: long_text,
        3: f"{long_text[:2_097_100]}!{long_text[2_097_100:]}",
        4: "ab" * 1_200_000 + "a" * 3_000_000,
    }
    actual = collect_by_id(
        remove_duplicate_spans(create_documents(spark, texts)).select(
            "doc_id", "removed"
        )
    )
    assert actual == {
        1: ([],),
        2: ([],),
        3: ([(0, 2_097_100), (2_097_101, 2_400_001)],),
        4: ([(2_400_000, 5_400_000)],),
    }


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(Random(3), 30)
    result = remove_duplicate_spans(
        create_documents(spark, [(doc_id, text) for doc_id in (None, 1, 1, 2, 2)])
    )
    retained_lengths = sorted(
        (row.doc_id or 0, len(row.kept)) for row in result.collect()
    )
    assert retained_lengths == [
        (0, len(text)),
        (1, len(text)),
        (1, len(text)),
        (2, 0),
        (2, 0),
    ]


def test_removes_same_spans_from_texts_sharing_an_id(spark):
    text = generate_text(Random(3), 30)
    result = remove_duplicate_spans(
        create_documents(
            spark, [(1, text), (2, f"own {text}"), (2, "other"), (2, None)]
        )
    )
    assert sorted(row.kept for row in result.filter("doc_id = 2").collect()) == [
        b"",
        b"othe",
        b"own ",
    ]


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, {})
    assert_matches_brute_force(spark, {1: None, 2: "short", 3: "short"})
