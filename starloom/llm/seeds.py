"""Content-based seeds for text windows, used as the shard key of an index.

A window is a fixed-length substring at any offset. Its seed is the hash of a region covering just
over half of the window, anchored at its minimizer (the 8-gram with the smallest hash). Equal
windows therefore have equal seeds. Consecutive windows often share a seed too, so a run of them can
be shuffled as a single passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starloom.llm.batches import flatten_bytes, sizes_to_offsets, run_starts

GRAM_BYTES = 8
RUNS_SCHEMA = "array<struct<seed: bigint, start: int, windows: int>>"

_POSITION_BITS = 16
_WINDOWS_PER_BATCH = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

MAX_WINDOW_BYTES = (1 << _POSITION_BITS) - _WINDOWS_PER_BATCH


def seeded_runs(texts: pa.Array, window_bytes: int) -> pa.ListArray:
    """Group each text's windows into consecutive runs by seed, covering every window exactly once.

    In periodic text such as ``ababab``, runs are as short as the period and each repeats the
    previous one. These are merged into one run with a null seed, marking it as a known duplicate.
    """
    data, offsets = flatten_bytes(texts)
    starts, seeds = _runs_across_texts(data, window_bytes)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - window_bytes + 1)
    splits = np.sort(np.concatenate([starts, offsets, start_limits]))
    splits = splits[run_starts(splits)]
    in_bounds = (
        splits[:-1] < start_limits[np.searchsorted(offsets, splits[:-1], "right") - 1]
    )
    seeds = seeds[np.searchsorted(starts, splits[:-1][in_bounds], "right") - 1]
    starts = splits[:-1][in_bounds]
    window_counts = np.diff(splits)[in_bounds]

    is_repeat = _repeats_previous_run(data, starts, window_counts, seeds, window_bytes)
    run_indices = np.flatnonzero(~is_repeat | run_starts(is_repeat))
    window_counts = np.diff(
        sizes_to_offsets(window_counts)[np.append(run_indices, len(window_counts))]
    )
    run_offsets = np.searchsorted(starts[run_indices], offsets)
    fields = [
        pa.array(seeds[run_indices].view(np.int64), mask=is_repeat[run_indices]),
        (starts[run_indices] - np.repeat(offsets[:-1], np.diff(run_offsets))).astype(
            np.int32
        ),
        window_counts.astype(np.int32),
    ]
    runs = pa.StructArray.from_arrays(fields, ["seed", "start", "windows"])
    return pa.ListArray.from_arrays(run_offsets, runs)


def _runs_across_texts(
    data: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and seed of each run, ignoring text boundaries."""
    grams_per_window = window_bytes - GRAM_BYTES + 1
    half_width = grams_per_window // 2
    starts = [np.zeros(0, np.int64)]
    seeds = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
        block = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_bytes - 1]
        grams = np.ndarray(
            len(block) - GRAM_BYTES + 1, "<u8", block, strides=(1,)
        ).copy()
        minimizers = _sliding_argmin(grams * _GOLDEN_RATIO, grams_per_window)
        # The hashed region ends at the minimizer if that fits in the window, or else starts at it.
        anchors = minimizers - half_width * (
            minimizers - np.arange(len(minimizers)) >= half_width
        )
        local_starts = np.flatnonzero(run_starts(anchors))
        anchors = anchors[local_starts]
        seed = np.zeros(len(local_starts), np.uint64)
        for offset in (*range(0, half_width, GRAM_BYTES), half_width):
            seed = (seed ^ grams[anchors + offset]) * _GOLDEN_RATIO
            seed ^= seed >> 32
        starts.append(batch_start + local_starts)
        seeds.append(seed)
    return np.concatenate(starts), np.concatenate(seeds)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the high bits are compared. Ties resolve to the leftmost index.
    """
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & position_mask).view(np.int64)


def _repeats_previous_run(
    data: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    seeds: np.ndarray,
    window_bytes: int,
) -> np.ndarray:
    """Return a mask of the runs whose bytes also occur at the start of the preceding run."""
    is_repeat = np.zeros(len(starts), bool)
    candidates = 1 + np.flatnonzero(
        (seeds[1:] == seeds[:-1]) & (np.diff(starts) == window_counts[:-1])
    )
    for period in np.unique(window_counts[candidates - 1]):
        runs = candidates[window_counts[candidates - 1] == period]
        byte_starts = starts[runs]
        byte_ends = starts[runs] + window_counts[runs] + window_bytes - 1
        low, high = byte_starts[0], byte_ends[-1]
        mismatches = low + np.flatnonzero(
            data[low:high] != data[low - period : high - period]
        )
        is_repeat[runs] = np.searchsorted(mismatches, byte_starts) == np.searchsorted(
            mismatches, byte_ends
        )
    return is_repeat
