"""All addresses, card numbers and phone numbers are synthetic test data."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from ordermill.llm.pii import decoding
from ordermill.llm.pii.detection import detect_pii, make_pii_detector, make_redactor
from ordermill.llm.pii.labelling import SPANS_TYPE, label_by_patterns
from ordermill.llm.pii.network import NUM_TAGS, Network, encode_symbols, spans_to_tags
from ordermill.llm.pii.patterns import find_pattern_spans
from ordermill.llm.pii.training import TrainingConfig, train_tagger
from ordermill.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
    read_sample_column,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def corpus(medium_shop) -> list[str]:
    return list(read_sample_column(medium_shop).values())


@pytest.fixture(scope="module")
def tagger(spark, corpus) -> Network:
    return train_tagger(
        label_by_patterns(create_documents(spark, enumerate(corpus[:800])))
    )


def test_linear_time_search_matches_reference_patterns():
    rng = Random(0)
    fragments = [
        *"a@.-+ ()_é٣019",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555",
        "555-0100",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert find_pattern_spans(text) == brute_force.personal_data(text), text


@pytest.mark.parametrize("unit", ["a", "1", "a@", "+1 ", "1-", "@a"])
def test_repeated_partial_matches_do_not_cause_excessive_backtracking(unit):
    assert find_pattern_spans(unit * 300_000) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.5, param.shape) for param in Network.untrained(2, 3, rng))
    )
    symbols = rng.integers(4, size=(6, 3))
    tags = rng.integers(NUM_TAGS, size=(6, 3))
    for param, gradient in zip(
        network, network.gradients(symbols, tags)[1], strict=True
    ):
        step = 1e-6 * rng.normal(size=param.shape)
        param += step
        loss_plus, _ = network.gradients(symbols, tags)
        param -= 2 * step
        loss_minus, _ = network.gradients(symbols, tags)
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 3, 7, 10])
    emissions = rng.normal(size=(10, NUM_TAGS))
    transitions = rng.normal(size=(NUM_TAGS, NUM_TAGS))
    expected = []
    for start, end in pairwise(bounds):
        expected += max(
            product(range(NUM_TAGS), repeat=end - start),
            key=lambda path: emissions[range(start, end), path].sum()
            + transitions[[0, *path], [*path, 0]].sum(),
        )
    assert decoding.viterbi_decode(emissions, transitions, bounds).tolist() == expected


def test_spans_across_window_boundaries_match_full_text_decoding(tagger):
    filler = generate_text(Random(0), 200)
    texts = [
        f"{filler[:n]} (555) 010-9999 and ana.bo@mail.example.org {filler}"
        for n in range(260, decoding.WINDOW_CORE_SIZE + 5)
    ]
    for text, spans in zip(texts, decoding.tag_texts(tagger, texts), strict=True):
        emissions = tagger.emissions(encode_symbols(f" {text} ")[:, None])[1:-1, :, 0]
        expected_tags = decoding.viterbi_decode(
            emissions, tagger.transitions, np.array([0, len(text)])
        )
        assert [text[start:end] for _, start, end in spans] == [
            "(555) 010-9999",
            "ana.bo@mail.example.org",
        ]
        assert np.array_equal(spans_to_tags(len(text), spans), expected_tags)


def test_held_out_recall_precision_and_false_positives(spark, tagger, corpus):
    held_out = label_by_patterns(
        create_documents(spark, enumerate(corpus[800:], 800))
    ).collect()
    predictions = decoding.tag_texts(tagger, [row.text for row in held_out])
    true_positives = sum(
        len(set(spans) & set(map(tuple, row.spans)))
        for row, spans in zip(held_out, predictions, strict=True)
    )
    assert true_positives >= 0.97 * sum(
        len(row.spans) for row in held_out
    ) and true_positives >= 0.9 * sum(map(len, predictions))
    assert all(
        by_pattern
        for detections in detect_pii(tagger, corpus[800:])
        for *_, by_pattern in detections
    )


def test_redacts_pii_missed_by_patterns(spark, tagger):
    expected = {
        "write to ana@example.org or to bo [at] example [dot] org now": "write to <EMAIL> or to <EMAIL> now",
        "é call +1 (555) 010-9999, or else 555-010-9999.": "é call <PHONE>, or else <PHONE>.",
        "pay 4111111111111111 or 4111.1111.1111.1111 here": "pay <CARD> or <CARD> here",
        "from 192.0.2.1 and 192[.]0[.]2[.]7 too": "from <IP> and <IP> too",
        "both +192.168.100.200 kinds": "both <PHONE> kinds",
    }
    non_pii_texts = [
        "on 2024-05-17 at 10:30 it cost 1,299.00",
        "not 4111111111111112 or 1.2.3.456",
    ]
    expected |= {text: text for text in non_pii_texts}
    redacted = create_documents(spark, enumerate(expected)).select(
        "text", make_redactor(spark, tagger)("text")
    )
    assert dict(rows_of(redacted)) == expected


def test_handles_edge_case_rows_and_long_texts(spark, tagger):
    long_prefix = "😀 words " * 300_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.co"),
        (99, f"{long_prefix}a@b.co or 555-010-9999"),
    ]
    result = create_documents(spark, rows * 2).select(
        "doc_id", make_pii_detector(spark, tagger)("text")
    )
    offset = len(long_prefix)
    assert result.count() == 2 * len(rows)
    assert {
        doc_id: spans
        for doc_id, (spans,) in collect_by_id(result.distinct()).items()
        if spans
    } == {
        None: [("email", 0, 6, True)],
        99: [
            ("email", offset, offset + 6, True),
            ("phone", offset + 10, offset + 22, False),
        ],
    }


def test_training_handles_empty_and_malformed_input(spark):
    assert train_tagger(label_by_patterns(create_documents(spark, []))) is None
    assert detect_pii(None, ["a@b.co", ""]) == [[("email", 0, 6, True)], []]

    config = TrainingConfig(steps=3)
    spans = [None, ("name", 0, 1), ("ip", None, 2), ("ip", 2, 1), ("email", 0, 500)]
    malformed = create_small_dataframe(
        spark,
        [(None, None), ("a@b.co", None), ("a@b.co", spans)],
        f"text string, spans {SPANS_TYPE}",
    )
    for labelled in (
        malformed,
        label_by_patterns(
            create_documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
        ),
    ):
        assert detect_pii(train_tagger(labelled, config), ["a@b.co", ""]) == [
            [("email", 0, 6, True)],
            [],
        ]
