"""Brute-force reference implementations of the corpus operators, for small test inputs."""

import os
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

Texts = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_ids(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def remove_repeated_spans(
    texts: Texts, window_size: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], remaining_bytes
    return result


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def similar_pairs(
    texts: Texts, shingle_size: int = 5, threshold_pct: int = 80
) -> dict[tuple[int, int], tuple[int, float]]:
    """Return the shared shingle count and Jaccard similarity of each pair meeting the threshold, smaller id first."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = {}
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if overlap and 100 * overlap >= threshold_pct * union_size:
            pairs[left, right] = overlap, overlap / union_size
    return pairs


def near_duplicate_groups(
    texts: Texts, shingle_size: int = 5, threshold_pct: int = 80
) -> dict[int, tuple[int, int]]:
    """Return the shingle count and connected component id for each document."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingle_sets, 2):
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if components[left] is not components[right]
            else 0
        )
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def benchmark_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def contamination(
    texts: Texts, items: Iterable[tuple], ngram_size: int = 13
) -> dict[int, tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matched benchmark item ids for each document."""
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        for ngram in shingles(" ".join(benchmark_words(item_text)), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = benchmark_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_item_ids - {None})),
        )
    return result


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(value: str) -> int:
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 if number > 9 else number for number in weighted) % 10

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and luhn_checksum(value) == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def count_character_ngrams(text: str | None) -> Counter:
    words = "".join(
        char.lower()[0] if char.isalpha() else " " for char in text or ""
    ).split()
    padded = f" {' '.join(words)} " if words else ""
    ngrams = (
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def profile(ngram_counts: Counter, size: int) -> list[str]:
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]
