"""Executor-side operations on blocks of binned training rows. This module is pickled by value."""

import gc
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CODES = 256

# A count and a residual sum are packed into 64 bits, so the count's width limits the rows per slice.
_COUNT_BITS = 14
_SLICE_ROWS = (1 << _COUNT_BITS) - 1

# (codes, labels, margins). Each byte code packs the bins of several features, and labels are -1 or 1.
# Each model's margins are the summed outputs of its trees so far, or None before the first tree.
Block = tuple[np.ndarray, np.ndarray, list[np.ndarray | None]]

# (lane, lookup table, threshold). A row goes left if its code in the lane, mapped to a bin if there is
# a table, is below the threshold. Node n has children 2n and 2n + 1, and the root is 1.
SplitCondition = tuple[int, bytes | None, int]
SplitConditions = Mapping[int, SplitCondition]
SplitEvaluator = Callable[[SplitCondition], np.ndarray]


class Lane(NamedTuple):
    """Features packed into one byte per row. Each code indexes a bin combination in `keys`."""

    features: list[int]
    n_bins: list[int]
    keys: np.ndarray

    def keys_of(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        keys = np.zeros(len(bins[0]), np.int64)
        for feature, n_bins in zip(self.features, self.n_bins):
            keys = keys * n_bins + bins[feature]
        return keys

    def codes_of(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        keys = self.keys_of(bins)
        has_all_keys = len(self.keys) == math.prod(self.n_bins)
        return (keys if has_all_keys else self.keys.searchsorted(keys)).astype(np.uint8)

    def tables(self) -> Iterator[tuple[int, bytes]]:
        """Yield each feature index with its code-to-bin lookup table."""
        quotient = self.keys
        for feature, n_bins in zip(self.features[::-1], self.n_bins[::-1]):
            quotient, bins = np.divmod(quotient, n_bins)
            yield feature, bins.astype(np.uint8).tobytes()


class Binning(NamedTuple):
    """A value's bin is the number of `edges` below it. `table` maps the codes in `lane` to bins."""

    edges: np.ndarray
    lane: int
    table: bytes


class HistogramRequest(NamedTuple):
    """The `nodes` and `lanes` for which a growing tree needs histograms."""

    questions: SplitConditions
    nodes: list[int]
    lanes: list[int]


def packed(
    labels: np.ndarray, bins: Sequence[np.ndarray], lanes: Sequence[Lane]
) -> np.ndarray:
    """Stack the 0/1 labels, followed by each lane's codes, into a byte matrix."""
    return np.vstack(
        [labels.astype(np.uint8), *(lane.codes_of(bins) for lane in lanes)]
    )


def _lookup_codes(codes: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(codes).translate(table.ljust(N_CODES)), np.uint8)


def _unpack_blocks(
    pieces: Iterator[Sequence[bytes]], saved: Sequence[Lane], block_rows: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Concatenate `packed` chunks into blocks and yield their labels and per-feature bins."""

    def decode_block(chunks: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        labels, *codes = np.hstack(chunks)
        bins = {
            feature: _lookup_codes(lane_codes, table)
            for lane, lane_codes in zip(saved, codes)
            for feature, table in lane.tables()
        }
        return labels, [bins[feature] for feature in sorted(bins)]

    chunks, n_buffered = [], 0
    for (payload,) in pieces:
        chunks.append(np.frombuffer(payload, np.uint8).reshape(1 + len(saved), -1))
        n_buffered += chunks[-1].shape[1]
        if n_buffered >= block_rows:
            yield decode_block(chunks)
            chunks, n_buffered = [], 0
    if n_buffered:
        yield decode_block(chunks)


def united(keys: Sequence[np.ndarray], more: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Union the keys per lane, keeping at most `N_CODES + 1`. The extra key signals overflow."""
    return [np.union1d(*pair)[: N_CODES + 1] for pair in zip(keys, more)]


def occurring_keys(
    pieces: Iterator[Sequence[bytes]],
    saved: Sequence[Lane],
    lanes: Sequence[Lane],
    block_rows: int,
) -> list[list[np.ndarray]]:
    """Merge the keys of `lanes` with those observed in the saved rows, using `united`."""
    keys = [lane.keys for lane in lanes]
    for _, bins in _unpack_blocks(pieces, saved, block_rows):
        keys = united(keys, [lane.keys_of(bins) for lane in lanes])
    return [keys]


def unpacked(
    pieces: Iterator[Sequence[bytes]],
    saved: Sequence[Lane],
    lanes: Sequence[Lane],
    block_rows: int,
    n_models: int,
) -> Iterator[Block]:
    """Yield the saved rows as blocks re-encoded with `lanes`, with no margins yet."""
    # Python workers run garbage collection after each task. Freezing saves hundreds of short tasks
    # from rescanning the objects of all imported libraries.
    gc.collect()
    gc.freeze()
    for labels, bins in _unpack_blocks(pieces, saved, block_rows):
        yield packed(labels, bins, lanes)[1:], 2 * labels.astype(np.int8) - 1, [
            None
        ] * n_models


def _make_split_evaluator(codes: np.ndarray) -> SplitEvaluator:
    """Return a function that maps a split condition to a mask of the block's rows that go left."""

    @cache
    def decode_lane(lane: int, table: bytes | None) -> np.ndarray:
        return codes[lane] if table is None else _lookup_codes(codes[lane], table)

    return lambda split: decode_lane(*split[:2]) < split[2]


def _get_node_rows(
    evaluate_split: SplitEvaluator, request: HistogramRequest
) -> list[np.ndarray]:
    """Return the row indices for each requested node. The request must not include the root."""
    node_masks = {}
    for node in sorted(
        {n >> shift for n in request.nodes for shift in range(n.bit_length() - 1)}
    ):
        if node ^ 1 in node_masks:
            mask = ~node_masks[node ^ 1]
        else:
            mask = evaluate_split(request.questions[node // 2])
            if node % 2:
                np.logical_not(mask, out=mask)
        if node > 3:
            mask &= node_masks[node // 2]
        node_masks[node] = mask
    return [node_masks[node].nonzero()[0] for node in request.nodes]


def histograms(
    blocks: Iterator[Block],
    requests: Sequence[HistogramRequest],
    n_lanes: int,
    scale: float,
) -> list[np.ndarray]:
    """Aggregate row counts and residual sums (in units of 1 / `scale`) by node, lane and code.

    Takes one request per model and concatenates their nodes in order. Integer sums are
    order-independent, so the trees do not depend on partitioning. `scale` must not exceed 2 ** 32.
    """
    end_offsets = np.cumsum([len(request.nodes) for request in requests])
    totals = np.zeros((2, n_lanes, end_offsets[-1], N_CODES), np.int64)
    for codes, labels, margins in blocks:
        evaluate_split = _make_split_evaluator(codes)
        for request, model_margins, model_totals in zip(
            requests, margins, np.split(totals, end_offsets[:-1], axis=2)
        ):
            if request.nodes:
                _accumulate_histograms(
                    model_totals,
                    codes,
                    labels,
                    model_margins,
                    request,
                    evaluate_split,
                    scale,
                )
    return [totals.transpose(2, 1, 3, 0)]


def _accumulate_histograms(
    totals: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray | None,
    request: HistogramRequest,
    evaluate_split: SplitEvaluator,
    scale: float,
) -> None:
    row_indices = None
    if request.questions:
        node_rows = _get_node_rows(evaluate_split, request)
        row_indices = np.concatenate(node_rows)
        node_offsets = np.repeat(
            N_CODES * np.arange(len(node_rows)), list(map(len, node_rows))
        )
    for start in range(
        0, len(labels if row_indices is None else row_indices), _SLICE_ROWS
    ):
        rows = slice(start, start + _SLICE_ROWS)
        low = 0
        high = 1
        if row_indices is not None:
            rows, offsets = row_indices[rows], node_offsets[rows]
            low = offsets[0] // N_CODES
            high = offsets[-1] // N_CODES + 1
            offsets = offsets - offsets[0]
        slice_margins = None if margins is None else _take_rows(margins, rows)
        packed_values = _pack_residuals_with_counts(
            _take_rows(labels, rows), slice_margins, scale
        )
        packed_sums = np.zeros((len(codes), high - low, N_CODES), np.int64)
        for lane in request.lanes:
            bucket_indices = _take_rows(codes[lane], rows).astype(np.intp)
            if high - low > 1:
                bucket_indices += offsets
            np.add.at(packed_sums[lane].reshape(-1), bucket_indices, packed_values)
        totals[0, :, low:high] += packed_sums & _SLICE_ROWS
        totals[1, :, low:high] += packed_sums >> _COUNT_BITS


def _take_rows(values: np.ndarray, rows: slice | np.ndarray) -> np.ndarray:
    return values[rows] if isinstance(rows, slice) else values.take(rows, mode="wrap")


def _pack_residuals_with_counts(
    labels: np.ndarray, margins: np.ndarray | None, scale: float
) -> np.ndarray:
    """Pack each row's quantized residual into an int64, with a count of 1 in the low bits."""
    residuals = labels.astype(np.float64)
    if margins is None:
        residuals *= scale
    else:
        magnitudes = residuals * margins
        magnitudes *= 2
        with np.errstate(over="ignore"):
            np.exp(magnitudes, out=magnitudes)
        magnitudes += 1
        residuals *= np.divide(4 * scale, magnitudes, out=magnitudes)
    packed_values = np.rint(residuals, out=residuals).astype(np.int64)
    packed_values <<= _COUNT_BITS
    packed_values += 1
    return packed_values


def _find_leaf_indices(
    evaluate_split: SplitEvaluator,
    splits: SplitConditions,
    index_by_leaf: Mapping[int, np.unsignedinteger],
    node: int = 1,
) -> np.ndarray:
    """Return the index of the leaf that each row would reach starting from `node`."""
    if node in index_by_leaf:
        return index_by_leaf[node]
    left, right = (
        _find_leaf_indices(evaluate_split, splits, index_by_leaf, 2 * node + side)
        for side in (0, 1)
    )
    leaf_indices = evaluate_split(splits[node]).view(np.uint8) * (left ^ right)
    leaf_indices ^= right
    return leaf_indices


def with_trees(
    block: Block, trees: Sequence[tuple[SplitConditions, Mapping[int, float]]]
) -> Block:
    """Return the block with each row's leaf value added to its margin, given one tree per model."""
    codes, labels, margins = block
    evaluate_split = _make_split_evaluator(codes)
    new_margins = []
    for previous_margins, (splits, leaves) in zip(margins, trees):
        indices = np.arange(len(leaves), dtype=np.min_scalar_type(len(leaves)))
        leaf_indices = _find_leaf_indices(
            evaluate_split, splits, dict(zip(leaves, indices))
        )
        new_margins.append(
            _take_rows(
                np.array(list(leaves.values())),
                np.broadcast_to(leaf_indices, len(labels)),
            )
        )
        if previous_margins is not None:
            new_margins[-1] += previous_margins
    return codes, labels, new_margins
