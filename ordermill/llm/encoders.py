"""Encode texts with the ``tokenizers`` and ``sentencepiece`` libraries, and find where texts can be split safely.

A position in a text is a *stable boundary* if no token spans it and the tokens on each side are independent of the
other side. Each tokenizer type has a rule that guarantees this from the surrounding bytes alone, regardless of the
rest of the text. A tokenizer without such a rule has no stable boundaries, so its texts are always encoded whole.
"""

import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.arrays import (
    as_list,
    binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    iter_batch_slices,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_BYTES = 64
BYTES_PER_CALL = 1 << 15

_WHITE_SPACE = b" \t\n\r"
# The second-to-last byte of every multi-byte whitespace character is one of these.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# The character that represents a space in a SentencePiece vocabulary.
_SPACE_MARK = "▁"


class Encoding(NamedTuple):
    """Concatenated token ``ids``, with the byte offset and token offset of each stable boundary and text end."""

    ids: np.ndarray
    offsets: np.ndarray
    ids_before: np.ndarray


class Encoder(ABC):
    """Base encoder that reproduces the library's token IDs, splitting at stable boundaries and caching the pieces."""

    opening = b""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}
        # Indexed by [byte after the position, byte before it].
        self._is_stable = np.zeros((256, 256), bool)

    def stable_places(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in UTF-8 bytes, including both ends, that are guaranteed to be stable."""
        is_stable = np.ones(len(data) + 1, bool)
        if len(data):
            is_stable[1:-1] = self._is_stable.take(
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            )
        return is_stable

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets. No special tokens are added."""
        ids, byte_offsets, token_offsets = self.encode_with_offsets(texts)
        return (
            ids,
            token_offsets[
                np.searchsorted(byte_offsets, get_bytes_and_offsets(texts)[1])
            ],
        )

    def encode_with_offsets(self, texts: pa.Array) -> Encoding:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self.stable_places(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(data, piece_offsets)
        if self.opening:
            prefixed = pc.binary_join_element_wise(self.opening, pieces, b"")
            pieces = pc.if_else(
                np.isin(piece_offsets[:-1], text_offsets), prefixed, pieces
            )
        pieces = pieces.dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(self._look_up(as_list(pieces.dictionary)), pa.binary()).take(
                pieces.indices
            )
        )
        return Encoding(
            ids.view(TOKEN_ID_DTYPE),
            piece_offsets,
            id_offsets // TOKEN_ID_DTYPE.itemsize,
        )

    def _allow_cuts(self, prev_bytes: Iterable[int], next_bytes: Iterable[int]) -> None:
        self._is_stable[np.ix_(list(next_bytes), list(prev_bytes))] = True

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_PIECES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            while len(self._known) > MAX_CACHED_PIECES // 2:
                self._known.popitem()
        encoded = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_slice in iter_batch_slices(
            sizes_to_offsets([len(pieces[i]) for i in cache_misses]), BYTES_PER_CALL
        ):
            indices = cache_misses[batch_slice]
            for i, ids in zip(
                indices, self._ask_library([pieces[i] for i in indices]), strict=True
            ):
                encoded[i] = ids
                if len(pieces[i]) <= MAX_CACHED_PIECE_BYTES:
                    self._known[pieces[i]] = ids
        return encoded

    @abstractmethod
    def _ask_library(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token IDs of each piece. The first piece of a text is already prefixed with ``opening``."""


class JsonEncoder(Encoder):
    """Generic encoder for the ``tokenizers`` library. Assumes nothing about the tokenizer, so no boundary is stable."""

    def __init__(self, definition: bytes):
        super().__init__()
        # Each task has one core, so the library does not need a thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ask_library(self, pieces: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, pieces)), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class WordEncoder(JsonEncoder):
    """Encoder for tokenizers that split on whitespace and drop it. Every position before ASCII whitespace is stable."""

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self._allow_cuts(range(256), _WHITE_SPACE)


class ByteLevelEncoder(JsonEncoder):
    """Encoder for tokenizers that keep every byte and pre-tokenize into runs of letters, digits, symbols or whitespace.

    Merges never cross runs. The pre-tokenization regex has no lookbehind and uses lookahead only after whitespace.
    So, unless the two characters could occur inside an added token, a boundary is stable if

    - a non-whitespace character is followed by ASCII whitespace, or
    - an ASCII letter or digit is followed by a visible ASCII character of a different class.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        vocabulary = self._tokenizer.get_vocab()
        self.token_sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.token_sizes[list(added_tokens)] = list(map(len, added_tokens.values()))

        visible_ascii = set(range(0x21, 0x7F))
        self._allow_cuts([*visible_ascii, *range(0x80, 0xC0)], _WHITE_SPACE)
        for char_class in (string.ascii_letters.encode(), string.digits.encode()):
            self._allow_cuts(char_class, visible_ascii - set(char_class))
        for token in added_tokens.values():
            for prev_byte, next_byte in pairwise(token):
                self._is_stable[next_byte, prev_byte] = False

    def stable_places(self, data: np.ndarray) -> np.ndarray:
        is_stable = super().stable_places(data)
        multibyte_ends = 2 + np.flatnonzero(is_stable[2:-1] & (data[1:-1] >= 0x80))
        is_stable[
            multibyte_ends[np.isin(data[multibyte_ends - 2], _WIDE_SPACE_BYTES)]
        ] = False
        return is_stable

    def _ask_library(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, concatenating them at stable boundaries: the library is twice as fast on a few long texts."""
        data, piece_offsets = get_bytes_and_offsets(pa.array(pieces, pa.binary()))
        chunk_offsets = np.concatenate(
            [[0], piece_offsets[~self.stable_places(data)[piece_offsets]], [len(data)]]
        )
        chunks = as_list(binary_array(data, chunk_offsets).cast(pa.string()))
        (encoding,) = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        return as_list(
            binary_array(
                ids,
                np.searchsorted(sizes_to_offsets(self.token_sizes[ids]), piece_offsets)
                * TOKEN_ID_DTYPE.itemsize,
            )
        )


class SentencePieceEncoder(Encoder):
    """Encoder for any ``sentencepiece`` model.

    The position before a run of spaces is stable for a BPE model whose only normalization is prepending a space,
    provided that no token contains a space after a non-space character. No merge can then cross that position.
    """

    opening = b" "

    def __init__(self, definition: bytes):
        # Import lazily so that only workers using a SentencePiece model load these modules.
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=definition)
        model = ModelProto.FromString(definition)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        tokens = {token.piece for token in model.pieces}
        is_bpe = (
            trainer.model_type == trainer.BPE and not trainer.treat_whitespace_as_suffix
        )
        preserves_text = not (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        escapes_spaces = (
            normalizer.add_dummy_prefix
            and normalizer.escape_whitespaces
            and _SPACE_MARK in tokens
        )
        has_multiword_tokens = any(
            _SPACE_MARK in token.lstrip(_SPACE_MARK) for token in tokens
        )
        if is_bpe and preserves_text and escapes_spaces and not has_multiword_tokens:
            self._allow_cuts(
                set(range(256)) - {ord(" "), _SPACE_MARK.encode()[-1]}, b" "
            )

    def _ask_library(self, pieces: list[bytes]) -> list[bytes]:
        """Encode each piece without its leading space, which the library adds back. A lone space is mapped directly."""
        encoded = self._processor.encode(
            [piece[1:].decode() for piece in pieces], num_threads=1
        )
        space_ids = [self._processor.piece_to_id(_SPACE_MARK)]
        pairs = zip(pieces, encoded, strict=True)
        return [
            np.array(space_ids if piece == b" " else ids, TOKEN_ID_DTYPE).tobytes()
            for piece, ids in pairs
        ]
