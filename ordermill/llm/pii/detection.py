"""Detect and redact PII in full texts by combining pattern matches with additional spans from the tagger."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import SparkSession

from ordermill.llm.arrays import as_list
from ordermill.llm.pii.decoding import tag_texts
from ordermill.llm.pii.network import Network
from ordermill.llm.pii.patterns import KINDS, Span, is_plausible, find_pattern_spans
from ordermill.llm.tasks import TextFunction, make_text_udf

Finding = tuple[str, int, int, bool]


def make_pii_detector(spark: SparkSession, tagger: Network | None) -> TextFunction:
    """Create a UDF that returns PII spans (``kind``, ``start``, ``end``, ``by_pattern``), sorted by kind and start.

    Offsets are in code points and ``end`` is exclusive. Pattern matches are always kept, and matches of different
    kinds may overlap. A tagger span is added if it is plausible for its kind and overlaps no pattern match. Null and
    empty texts have no spans. If ``tagger`` is None, only the patterns are applied.
    """

    def detect_batch(texts: pa.Array) -> list[list[Finding]]:
        return detect_pii(tagger, as_list(texts))

    return make_text_udf(
        spark,
        detect_batch,
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>",
    )


def make_redactor(spark: SparkSession, tagger: Network | None) -> TextFunction:
    """Create a UDF that replaces each PII span in a text column with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> list[str]:
        raw_texts = as_list(texts)
        return list(map(_redact_text, raw_texts, detect_pii(tagger, raw_texts)))

    return make_text_udf(spark, redact_batch, "string")


def detect_pii(tagger: Network | None, texts: Sequence[str]) -> list[list[Finding]]:
    return list(
        map(
            _reconcile_findings,
            texts,
            tag_texts(tagger, texts) if tagger else [[]] * len(texts),
        )
    )


def _reconcile_findings(text: str, tagged: Sequence[Span]) -> list[Finding]:
    findings = [(*span, True) for span in find_pattern_spans(text)]
    if tagged:
        pattern_mask = bytearray(len(text))
        for _, start, end, _ in findings:
            pattern_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in tagged:
            if not any(pattern_mask[start:end]) and is_plausible(
                text, Span(kind, start, end)
            ):
                findings.append((kind, start, end, False))
    return sorted(findings, key=lambda finding: (KINDS.index(finding[0]), finding[1]))


def _redact_text(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
