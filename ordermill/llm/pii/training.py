"""Train the PII tagger on a bounded sample of labelled spans."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from ordermill.llm.arrays import as_list
from ordermill.llm.frames import sanitize_text
from ordermill.llm.pii.network import PADDING, Network, encode_symbols, spans_to_tags
from ordermill.llm.pii.patterns import KINDS, Span
from ordermill.llm.tasks import Columns, map_texts

# Adam decay rates and the gradient clipping threshold.
MOMENTUM, VARIANCE_DECAY = 0.9, 0.99
MAX_GRADIENT_NORM = 20
# Clipping transition scores keeps the segments that need Viterbi decoding short.
MAX_TRANSITION = 1.5


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sampling limits for the PII tagger.

    Training uses at most ``max_windows`` windows of ``window`` characters, with ``batch`` windows per step.
    At most ``max_spans_per_text`` spans are sampled from each text.
    """

    max_windows: int = 16_000
    max_spans_per_text: int = 64
    window: int = 72
    steps: int = 300
    batch: int = 64
    learning_rate: float = 0.04
    embedding: int = 6
    hidden: int = 10
    seed: int = 0


def train_tagger(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Network | None:
    """Train on rows of ``text`` and ``spans`` (kind, start, end). Return None if there is no training text.

    Windows are sampled around the spans, plus about as many at random offsets. Null spans and unknown kinds are
    ignored.
    """
    kinds_sql = ", ".join(f"'{kind}'" for kind in KINDS)
    is_valid = (
        f"span.kind IN ({kinds_sql}) AND 0 <= span.start AND span.start < span.end"
    )
    cleaned_df = labelled.select(
        sanitize_text().alias("text"),
        expr(f"filter(spans, span -> {is_valid}) AS spans"),
    )
    windows_df = map_texts(
        cleaned_df.filter("text <> ''"),
        partial(_extract_windows, training),
        "window binary",
    )
    sample = (
        windows_df.orderBy(xxhash64("window")).limit(training.max_windows).collect()
    )
    if not sample:
        return None
    symbols, tags = np.stack(
        [np.frombuffer(window, np.uint8).reshape(2, -1) for (window,) in sample], axis=2
    )
    return fit(symbols, tags, training)


def fit(symbols: np.ndarray, tags: np.ndarray, training: TrainingConfig) -> Network:
    """Fit (step, window) arrays with Adam, decaying the learning rate to zero over the second half of training."""
    rng = np.random.default_rng(training.seed)
    network = Network.untrained(training.embedding, training.hidden, rng)
    means, variances = ([np.zeros_like(param) for param in network] for _ in range(2))
    for step in range(1, training.steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=training.batch)
        _, grads = network.gradients(symbols[:, batch_indices], tags[:, batch_indices])
        clip_factor = MAX_GRADIENT_NORM / max(
            MAX_GRADIENT_NORM, np.sqrt(sum((grad**2).sum() for grad in grads))
        )
        step_size = training.learning_rate * min(1, 2 - 2 * (step - 1) / training.steps)
        step_size *= np.sqrt(1 - VARIANCE_DECAY**step) / (1 - MOMENTUM**step)
        for param, grad, mean, variance in zip(
            network, grads, means, variances, strict=True
        ):
            mean += (1 - MOMENTUM) * (clip_factor * grad - mean)
            variance += (1 - VARIANCE_DECAY) * ((clip_factor * grad) ** 2 - variance)
            param -= step_size * mean / (np.sqrt(variance) + 1e-8)
        np.clip(
            network.transitions,
            -MAX_TRANSITION,
            MAX_TRANSITION,
            out=network.transitions,
        )
    return network


def _extract_windows(
    training: TrainingConfig, labelled: pa.RecordBatch
) -> Iterator[Columns]:
    """Sample training windows, each serialised as its symbols followed by its tags."""
    size, windows = training.window, []
    for text, raw_spans in zip(
        as_list(labelled["text"]), labelled["spans"].to_pylist(), strict=True
    ):
        spans = [
            Span(*map(span.get, Span._fields))
            for span in raw_spans or []
            if span["start"] < len(text)
        ]
        symbols = np.pad(encode_symbols(text), size, constant_values=PADDING)
        tags = np.pad(spans_to_tags(len(text), spans), size)

        rng = np.random.default_rng([training.seed, zlib.crc32(symbols)])
        sampled_spans = [
            spans[index]
            for index in rng.permutation(len(spans))[: training.max_spans_per_text]
        ]
        positive_offsets = [
            size + start - rng.integers(max(size - end + start, 1))
            for _, start, end in sampled_spans
        ]
        for offset in [
            *positive_offsets,
            *rng.integers(size, size + len(text), len(sampled_spans) + 1),
        ]:
            # Skip windows that truncate a span, since they may omit the characters that identify its kind.
            if not any(tag and tag % 2 == 0 for tag in tags[[offset, offset + size]]):
                windows.append(
                    symbols[offset : offset + size].tobytes()
                    + tags[offset : offset + size].tobytes()
                )
    yield {"window": windows}
