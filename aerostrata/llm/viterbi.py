"""Batched Viterbi decoding with a constant penalty for label transitions."""

import numpy as np

_LANE_LENGTH = 256


def decode_spans(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of each span in the highest-scoring labelling.

    ``scores`` has one row per label and one column per position. Sequences are concatenated, with
    offsets given by ``sequence_starts``. Ties favour extending a span, then the lowest label.
    """
    length = scores.shape[1]
    if not length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lower_bounds = np.full(length, -penalty, scores.dtype)
    lower_bounds[sequence_starts] = 0
    relative_scores = _compute_relative_scores(scores, lower_bounds)

    # When backtracking, keep a label until its score is more than the penalty below the best.
    is_break = relative_scores < -penalty
    is_break[:, sequence_starts - 1] = True
    breaks = np.where(is_break, np.arange(length, dtype=np.int32), np.int32(-1))
    np.maximum.accumulate(breaks, axis=1, out=breaks)
    spans, position = [], length - 1
    while position >= 0:
        label = relative_scores[:, position].argmax()
        position = breaks[label, position - 1] if position else -1
        spans.append((position + 1, label))
    span_starts, labels = np.array(spans[::-1], np.int64).T
    return span_starts, labels


def _compute_relative_scores(
    scores: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute the best path score per label and position, relative to that position's maximum.

    Positions are split into lanes for vectorised processing. Each lane starts from an estimate of
    the previous lane's final scores and is recomputed whenever that estimate changes. The effect
    of the initial scores fades quickly, so this converges to the exact values in about two passes,
    even for a single long sequence.
    """
    label_count, length = scores.shape
    padding = -length % _LANE_LENGTH
    by_lane = np.pad(scores, ((0, 0), (0, padding))).reshape(
        label_count, -1, _LANE_LENGTH
    )
    step_scores = np.ascontiguousarray(by_lane.transpose(2, 0, 1))
    step_bounds = np.ascontiguousarray(
        np.pad(lower_bounds, (0, padding)).reshape(-1, _LANE_LENGTH).T
    )

    relative_scores = np.empty_like(step_scores)
    initial_scores = np.zeros_like(step_scores[0])
    pending = np.arange(step_scores.shape[2])
    while len(pending):
        current = initial_scores[:, pending]
        for score, lower_bound, relative_score in zip(
            step_scores, step_bounds, relative_scores
        ):
            current = score.take(pending, axis=1) + np.maximum(
                current, lower_bound[pending]
            )
            current -= current.max(axis=0)
            relative_score[:, pending] = current
        pending = 1 + np.flatnonzero(
            (relative_scores[-1, :, :-1] != initial_scores[:, 1:]).any(axis=0)
        )
        initial_scores[:, 1:] = relative_scores[-1, :, :-1]
    return relative_scores.transpose(1, 2, 0).reshape(label_count, -1)[:, :length]
