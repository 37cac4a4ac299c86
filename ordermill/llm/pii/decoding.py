"""Sequence tagging of full texts using sliding-window inference and CRF decoding.

Windows overlap, and each character uses the emission scores from the window in which it is farthest from an edge.
The best CRF path is then decoded over the full text, so a span can cross any number of windows. Wherever the outside
(O) tag leads by more than transition scores can offset, the best path is guaranteed to use it. These positions split
the text into short, independent segments, and only those segments are decoded.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from ordermill.llm.arrays import sizes_to_offsets, enumerate_lists, find_run_offsets
from ordermill.llm.pii.network import PADDING, NUM_TAGS, Network, encode_symbols
from ordermill.llm.pii.patterns import KINDS, Span

WINDOW_CORE_SIZE = 320
CONTEXT_MARGIN = 24
WINDOWS_PER_BATCH = 1024


def tag_texts(network: Network, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans in the highest-scoring tag sequence for each text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // WINDOW_CORE_SIZE)
    starts = CONTEXT_MARGIN + sizes_to_offsets(
        window_counts * WINDOW_CORE_SIZE + CONTEXT_MARGIN
    )
    symbols = np.full(starts[-1], PADDING, np.uint8)
    is_text = np.zeros(starts[-1], bool)
    for start, text in zip(starts.tolist(), texts):
        symbols[start : start + len(text)], is_text[start : start + len(text)] = (
            encode_symbols(text),
            True,
        )

    text_indices, window_indices = enumerate_lists(window_counts)
    candidates = zip(
        *_score_candidate_positions(
            network,
            symbols,
            is_text,
            starts[text_indices] + window_indices * WINDOW_CORE_SIZE,
        ),
        strict=True
    )
    positions, scores = map(np.concatenate, candidates)
    segment_offsets = find_run_offsets(positions - np.arange(len(positions)))
    tags = viterbi_decode(scores, network.transitions, segment_offsets)

    kinds = (tags - 1) // 2
    run_offsets = find_run_offsets(
        positions - np.arange(len(positions)), kinds, np.cumsum(tags % 2)
    )
    first = run_offsets[:-1][tags[run_offsets[:-1]] > 0]
    last = run_offsets[1:][tags[run_offsets[:-1]] > 0] - 1
    text_indices = np.searchsorted(starts, positions[first], "right") - 1
    span_fields = np.stack(
        [
            text_indices,
            kinds[first],
            positions[first] - starts[text_indices],
            positions[last] + 1 - starts[text_indices],
        ]
    )
    spans = [[] for _ in texts]
    for text_index, kind, start, end in span_fields.T.tolist():
        spans[text_index].append(Span(KINDS[kind], start, end))
    return spans


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Run batched Viterbi decoding over all segments, assuming an outside tag before and after each one."""
    lengths = np.diff(segment_offsets)
    starts = segment_offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()

    path_scores = np.full((len(starts), NUM_TAGS), -np.inf)
    path_scores[:, 0] = 0
    backpointers = np.zeros(scores.shape, np.uint8)
    for step, num_active in enumerate(active_counts):
        rows = starts[:num_active] + step
        candidate_scores = path_scores[:num_active, None, :] + transitions.T
        backpointers[rows] = candidate_scores.argmax(axis=2)
        path_scores[:num_active] = candidate_scores.max(axis=2) + scores[rows]

    tags = np.zeros(len(scores), np.int64)
    current_tags = (path_scores + transitions[:, 0]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        rows = starts[:num_active] + step
        tags[rows] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[rows, current_tags[:num_active]]
    return tags


def _score_candidate_positions(
    network: Network, symbols: np.ndarray, is_text: np.ndarray, core_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in order, the positions where the best path may not use the outside tag, with their emission scores."""
    transitions = network.transitions
    two_step_scores = transitions[:, :, None] + transitions[None, :, :]
    max_gains = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))

    yield np.empty(0, np.int64), np.empty((0, NUM_TAGS), np.float32)
    for batch_start in range(0, len(core_starts), WINDOWS_PER_BATCH):
        starts = core_starts[batch_start : batch_start + WINDOWS_PER_BATCH]
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, WINDOW_CORE_SIZE + 2 * CONTEXT_MARGIN
        )[starts - CONTEXT_MARGIN]
        scores = network.emissions(np.ascontiguousarray(windows.T))[
            CONTEXT_MARGIN:-CONTEXT_MARGIN
        ]
        is_candidate = np.stack(
            [
                (step[1:] + max_gains[1:, None]).max(axis=0) >= step[0]
                for step in scores
            ],
            axis=1,
        )
        window_indices, steps = np.nonzero(is_candidate)
        in_text = is_text[starts[window_indices] + steps]
        yield (starts[window_indices] + steps)[in_text], scores[
            steps[in_text], :, window_indices[in_text]
        ]
