import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from ordermill.llm.token_counts import count_tokens
from ordermill.llm.tokenizer import DEFAULT_VOCABULARY, Vocabulary, encoder_for
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = (
    *" \n\t\r\v\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000'sdtaZ019.,-|<>éßà李😀\u0301٣\0",
    *("  ", "\n\n", " the", "'ll", "'re", "<|endoftext|>", "<|endof", "text|>"),
)
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def generate_edge_case_text(rng: Random, num_fragments: int) -> str:
    return "".join(
        rng.choices(
            rng.sample(EDGE_CASE_FRAGMENTS, rng.choice([3, 8, 30])), k=num_fragments
        )
    )


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(vocab_path: Path) -> Callable[[str], list[int]]:
    if vocab_path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(vocab_path)).encode
    tokenizer = Tokenizer.from_file(str(vocab_path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_segmented_encoding_matches_full_text_ids_and_offsets():
    rng = Random(0)
    encoder = encoder_for(Vocabulary.read())
    texts = [generate_edge_case_text(rng, rng.randint(0, 14)) for _ in range(20_000)]
    ids, bounds = encoder.encode(pa.array(["skipped", *texts])[1:])
    for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
        assert ids[start:end].tolist() == token_ids(text), repr(text)
        assert encoder.token_sizes[ids[start:end]].sum() == len(text.encode())


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_alternative_vocabularies_match_reference_encoder(name):
    rng, vocab_path = Random(0), vocabulary_file(name)
    separators = ["", " ", "▁ ", " ▁", "Σ ", " \u0301", ";\r "]
    texts = [
        rng.choice(separators).join(
            generate_edge_case_text(rng, rng.randint(0, 5)) for _ in range(3)
        )
        for _ in range(10_000)
    ]
    ids, bounds = encoder_for(Vocabulary.read(vocab_path)).encode(
        pa.array(["skipped", *texts])[1:]
    )
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == list(
        map(load_reference_encoder(vocab_path), texts)
    )


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_alternative_vocabularies_support_chunked_counting(spark, name):
    rng, vocab_path = Random(2), vocabulary_file(name)
    texts = [
        generate_text(rng, 2000),
        *EDGE_CASE_TEXTS,
        *(generate_edge_case_text(rng, rng.randint(0, 150)) for _ in range(200)),
    ]
    actual = collect_by_id(
        count_tokens(
            create_documents(spark, enumerate(texts)),
            str(vocab_path),
            chunk_bytes=64,
            overlap=30,
        )
    )
    encode = load_reference_encoder(vocab_path)
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [
        len(encode(text or "")) for text in texts
    ]
    assert actual[0][2] == -(-(len(texts[0]) - 30) // 64)


def test_falls_back_to_full_text_encoding_without_safe_split_boundaries(tmp_path):
    # Modify both tokenizers so that whitespace normalization depends on context.
    tokenizer_config = json.loads(vocabulary_file(DEFAULT_VOCABULARY).read_bytes())
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    model = ModelProto.FromString(vocabulary_file(PIECES).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True

    texts = [" ", "a b a b", "  a   b  "]
    for name, content in {
        "altered.json": json.dumps(tokenizer_config).encode(),
        "x.model": model.SerializeToString(),
    }.items():
        (tmp_path / name).write_bytes(content)
        ids, offsets, bounds = encoder_for(
            Vocabulary.read(tmp_path / name)
        ).encode_with_offsets(pa.array(texts))
        assert offsets.tolist() == [0, 1, 8, 17]
        expected = list(map(load_reference_encoder(tmp_path / name), texts))
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="ranks.tiktoken"):
        Vocabulary.read("ranks.tiktoken")


@pytest.mark.parametrize(("chunk_bytes", "overlap"), [(18, 9), (64, 20), (16_384, 128)])
def test_chunked_counts_match_full_text_counts(spark, chunk_bytes, overlap):
    rng = Random(overlap)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_edge_case_text(rng, rng.randint(0, 300)) for _ in range(300)),
    ]
    texts += [generate_text(rng, 60)[:size] for size in range(200)]
    result = count_tokens(
        create_documents(spark, enumerate(texts)),
        chunk_bytes=chunk_bytes,
        overlap=overlap,
    )
    expected = {
        doc_id: (len((text or "").encode()), len(token_ids(text)))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(result.drop("n_chunks")) == expected


def test_chunk_overlap_grows_only_when_needed(spark):
    texts = {
        1: generate_text(Random(1), 400_000),
        2: ("x" * 1500 + " ") * 100,
        3: "a" * 100_001,
    }
    actual = collect_by_id(
        count_tokens(create_documents(spark, texts), chunk_bytes=1024, overlap=64)
    )
    assert [actual[doc_id][1] for doc_id in texts] == [
        len(token_ids(text)) for text in texts.values()
    ]
    assert [actual[doc_id][2] for doc_id in texts] == [
        -(-(len(texts[1]) - 64) // 1024),
        37,
        1,
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b " * 50),
        (1, None),
        (1, "a b " * 50),
        (1, "a b " * 50),
        (1, "c d " * 50),
        (None, "z" * 300),
    ]
    result = count_tokens(
        create_documents(spark, rows), chunk_bytes=32, overlap=12
    ).select("doc_id", "n_tokens")
    assert sorted(rows_of(result), key=str) == sorted(
        ((doc_id, len(token_ids(text))) for doc_id, text in rows), key=str
    )


def test_short_texts_are_not_shuffled(spark):
    counts = count_tokens(
        spark.range(100).selectExpr("id AS doc_id", "repeat(' a', int(id)) AS text")
    )
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan
    assert collect_by_id(counts) == {n: (2 * n, n, 1) for n in range(100)}


def test_empty_input_produces_no_counts(spark):
    assert rows_of(count_tokens(create_documents(spark, []))) == []
