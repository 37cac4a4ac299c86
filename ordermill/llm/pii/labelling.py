"""Generate PII span labels for an unlabelled corpus.

Pattern matches provide weak labels. To help the tagger generalize beyond the patterns, random values in other formats
are inserted between words, along with non-PII numbers as negative examples. All inserted values are synthetic.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import as_list
from ordermill.llm.frames import bounded_sample, sanitize_text
from ordermill.llm.pii.patterns import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    Span,
    find_candidate_spans,
)
from ordermill.llm.tasks import Columns, map_texts

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
VALUES_PER_DOCUMENT = 8

# Templates by PII kind; None holds negative examples. Placeholders: # is a digit, N a number up to 255, W a word,
# T a top-level domain, X a hexadecimal key and S a few punctuation characters.
VALUE_TEMPLATES = {
    EMAIL: (
        "W@W.T",
        "W.W@W.W.T",
        "W##@W#.W.T",
        "W [at] W [dot] T",
        "W.W(at)W(dot)T",
        "W_W[at]W.T",
        "W## @ W.T",
    ),
    IP: ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    CARD: (
        *(separator.join(["####"] * 4) for separator in ("", " ", "-", ".")),
        "#### ###### #####",
    ),
    PHONE: (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0### #######",
    ),
    None: (
        "####-##-##",
        "##.##.####",
        "##:##",
        "N",
        "####",
        "N.N",
        "N.N.N",
        "$#,###.##",
        "N%",
        "@W",
        "X",
        "S",
        "(W)",
    ),
}
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")


def label_by_patterns(documents: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Return a bounded sample with ``doc_id``, ``text`` and ``spans``. Labels are deterministic for a given sample."""
    sample = bounded_sample(
        documents.select("doc_id", sanitize_text().alias("text")), max_documents
    )
    return map_texts(
        sample, _label_batch, f"doc_id long, text string, spans {SPANS_TYPE}"
    )


def _label_batch(documents: pa.RecordBatch) -> Iterator[Columns]:
    texts, spans = zip(
        *map(
            _inject_synthetic_pii,
            documents["doc_id"].to_pylist(),
            as_list(documents["text"]),
        ),
        strict=True,
    )
    yield {"doc_id": documents["doc_id"], "text": list(texts), "spans": list(spans)}


def _inject_synthetic_pii(doc_id: int | None, text: str) -> tuple[str, list[Span]]:
    rng = random.Random(f"{doc_id} {len(text)}")
    words = re.findall("[A-Za-z]{2,12}", text)
    word_boundaries = [
        match.start() for match in re.finditer(r"(?<=[^\W\d]) (?=[^\W\d])", text)
    ]
    augmented, spans, cursor = "", [], 0
    for boundary in [
        *sorted(
            rng.sample(
                word_boundaries, min(len(word_boundaries), VALUES_PER_DOCUMENT - 1)
            )
        ),
        len(text),
    ]:
        offset = len(augmented)
        spans += [
            Span(kind, offset + start, offset + end)
            for kind, start, end in _find_training_spans(text[cursor:boundary])
        ]
        kind = rng.choice([*VALUE_TEMPLATES, None])
        value = "".join(
            _fill_placeholder(char, words, rng)
            for char in rng.choice(VALUE_TEMPLATES[kind])
        )
        prefix, suffix = rng.choice(
            [("", "")] * 6 + [("", "."), ("", ","), ("(", ")"), ("<", ">"), ('"', '"')]
        )
        augmented += (
            f"{text[cursor:boundary]}{rng.choice(['', '', '', ':', '.'])} {prefix}"
        )
        if kind:
            spans.append(Span(kind, len(augmented), len(augmented) + len(value)))
        augmented, cursor = augmented + value + suffix, boundary
    return augmented, spans


def _find_training_spans(text: str) -> Iterator[Span]:
    """Return spans to use as training labels. Card checksums are ignored because the tagger only learns formats."""
    return (
        span
        for span in find_candidate_spans(text)
        if span.end - span.start >= {CARD: 13, PHONE: 10}.get(span.kind, 0)
    )


def _fill_placeholder(char: str, words: list[str], rng: random.Random) -> str:
    match char:
        case "#":
            return rng.choice(string.digits)
        case "N":
            return str(rng.randrange(rng.choice([10, 256])))
        case "W" if words and rng.random() < 0.5:
            return rng.choice(words)
        case "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        case "T":
            return rng.choice(TOP_LEVEL_DOMAINS)
        case "X":
            return rng.randbytes(rng.randint(3, 16)).hex()
        case "S":
            return "".join(rng.choices(string.punctuation, k=rng.randint(1, 3)))
    return char
