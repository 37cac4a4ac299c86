"""Validate the corpus jobs on the sample tables against reference SQL, brute-force results and held-out labels."""

import zlib
from hashlib import sha256
from statistics import mean

import duckdb
import numpy as np
import pytest

from ordermill.llm import plain_sql, queries
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_sample_column
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "select"),
    [
        (queries.url_verdicts, plain_sql.URL_VERDICTS),
        (queries.near_duplicates, plain_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["urls", "near duplicates", "contamination"],
)
def test_job_matches_reference_sql(spark, small_shop, job, select):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small_shop}/{table}.parquet").create_view(table)
        assert_same_rows(
            job(spark, small_shop), connection.sql(select).to_arrow_table()
        )


def test_personal_data_matches_brute_force(spark, small_shop):
    def summarize_pii(text):
        spans = brute_force.personal_data(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans

    expected = {
        doc_id: summarize_pii(text)
        for doc_id, text in read_sample_column(small_shop).items()
    }
    assert collect_by_id(queries.personal_data(spark, small_shop)) == expected


def test_repeated_passages_match_brute_force(spark, small_shop):
    texts = read_sample_column(small_shop)
    assert collect_by_id(queries.repeated_passages(spark, small_shop)) == {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
            texts
        ).items()
    }


def test_token_counts_and_packed_pieces(spark, small_shop):
    texts = read_sample_column(small_shop)
    tokens_by_doc = {
        doc_id: brute_force.token_ids(text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            len(text.encode()),
            len(tokens_by_doc[doc_id]),
            len(tokens_by_doc[doc_id]) > 512,
        )
        for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.token_counts(spark, small_shop)) == expected

    pieces = queries.packed_pieces(spark, small_shop).collect()
    total_tokens = sum(len(tokens) + 1 for tokens in tokens_by_doc.values())
    for piece in pieces:
        tokens = np.array([*tokens_by_doc[piece.doc_id], 0], "<u4")[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(tokens.tobytes())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= total_tokens / 2048 + 2


def test_language_accuracy_on_held_out_documents(spark, medium_shop):
    labels = read_sample_column(medium_shop, "lang")
    predictions = collect_by_id(queries.languages(spark, medium_shop))
    assert all(
        predictions[doc_id][0] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        and 0 <= predictions[doc_id][2] <= 1
        for doc_id in labels
    )
    assert (
        mean(
            language == labels[doc_id]
            for doc_id, (held_out, language, _) in predictions.items()
            if held_out
        )
        >= 0.99
    )


def test_quality_recall_per_class_on_held_out_documents(spark, medium_shop):
    labels = read_sample_column(medium_shop, "quality", "labels")
    predictions = collect_by_id(queries.quality_scores(spark, medium_shop))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _, _) in predictions.items()
    )
    assert all(
        predicted == (score >= 0.3) for _, score, predicted in predictions.values()
    )
    for label in (0, 1):
        assert (
            mean(
                predictions[doc_id][2] == label
                for doc_id in labels
                if predictions[doc_id][0] and labels[doc_id] == label
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_shop, tmp_path):
    split_hash = "crc32(string(doc_id))"
    spark.read.parquet(f"{small_shop}/documents.parquet").selectExpr(
        "doc_id", "text", f"if({split_hash} % 3 = 1, 'xx', lang) AS lang"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_shop}/labels.parquet").selectExpr(
        "doc_id", f"if({split_hash} % 5 = 0, 1 - quality, quality) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    for job in (queries.languages, queries.quality_scores):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, small_shop))
