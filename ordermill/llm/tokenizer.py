"""Load and broadcast a vocabulary file, and select an encoder whose stable token boundaries are valid for it."""

import json
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple, Self

from pyspark import Broadcast
from pyspark.sql import SparkSession

from ordermill.llm.encoders import (
    ByteLevelEncoder,
    Encoder,
    JsonEncoder,
    SentencePieceEncoder,
    WordEncoder,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
JSON, SENTENCEPIECE = ".json", ".model"

# ``tokenizers`` pipeline steps that never operate across whitespace. Only the relevant settings are matched.
_WORDWISE_STEPS = (
    *(
        {"type": name}
        for name in (
            "NFC",
            "NFD",
            "NFKC",
            "NFKD",
            "Lowercase",
            "ByteLevel",
            "Digits",
            "Punctuation",
        )
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that split on all whitespace and discard it.
_WORD_SPLITTERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_SPLITTER = {"type": "ByteLevel", "add_prefix_space": False}


class Vocabulary(NamedTuple):
    suffix: str
    definition: bytes

    @classmethod
    def read(cls, path: str | Path | None = None) -> Self:
        """Read a local ``tokenizers`` or ``sentencepiece`` file, or the default vocabulary in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.suffix not in (JSON, SENTENCEPIECE):
            raise ValueError(
                f"A vocabulary must be a {JSON} or a {SENTENCEPIECE} file, but got: {file.name}"
            )
        return cls(file.suffix, file.read_bytes())


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a vocabulary with :meth:`Vocabulary.read` and broadcast it to the executors."""
    return spark.sparkContext.broadcast(Vocabulary.read(path))


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the vocabulary's encoder, memoized per process so that its cached state is reused across tasks."""
    encoder_cls = (
        SentencePieceEncoder
        if vocabulary.suffix == SENTENCEPIECE
        else _select_encoder_class(json.loads(vocabulary.definition))
    )
    return encoder_cls(vocabulary.definition)


def _select_encoder_class(config: dict) -> type[JsonEncoder]:
    normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
    pre_tokenizer, *other_pre_tokenizers = _get_pipeline_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    other_steps = [*normalizers, *other_pre_tokenizers]
    added_tokens = config.get("added_tokens", [])
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ):
        return JsonEncoder
    if (
        _matches_any(pre_tokenizer, _BYTE_SPLITTER)
        and pre_tokenizer.get("use_regex", True)
        and not other_steps
    ):
        return ByteLevelEncoder
    is_wordwise = all(_matches_any(step, *_WORDWISE_STEPS) for step in other_steps)
    adds_only_words = all(
        token["content"].split() == [token["content"]] for token in added_tokens
    )
    return (
        WordEncoder
        if _matches_any(pre_tokenizer, *_WORD_SPLITTERS)
        and is_wordwise
        and adds_only_words
        else JsonEncoder
    )


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _matches_any(step: dict, *patterns: dict) -> bool:
    return any(pattern.items() <= step.items() for pattern in patterns)
