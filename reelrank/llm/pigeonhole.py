"""Exact Hamming-distance similarity join using the generalized pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m parts, each with a threshold of at least -1. If the thresholds sum to d - m + 1, any two
fingerprints within Hamming distance d are within the threshold in at least one part. Thresholds are chosen per
fingerprint to minimize its search cost, so it can skip a part that would produce many candidates. The cost estimates
affect only performance, not correctness.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.buffers import lengths_to_offsets, batch_slices, concat_ranges
from reelrank.llm.components import EDGE_SCHEMA, UnionFind
from reelrank.llm.tiles import group_bipartite_tiles
from reelrank.session import get_parallelism

FINGERPRINT_BITS = 64
TILE_ROWS = 16_384
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50
# A part's distribution is estimated from histograms over groups of at most this many bits.
_HISTOGRAM_BITS = 11
# Candidates checked per probe in the first pass, and a prime stride that staggers the probes' start offsets.
_FIRST_LOOK, _STRIDE = 64, 2_654_435_761
_ROWS_PER_BATCH = 1 << 20
_BUCKETS_PER_TASK = 8


def find_hamming_edges(
    nodes_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node`` that are within ``max_distance`` bits of each other.

    Each tile emits a spanning forest of its matching pairs rather than every pair, which yields the same connected
    components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    nodes_df = nodes_df.select("node")
    num_nodes = nodes_df.count()
    cooccurrence = _aggregate_counters(
        nodes_df,
        lambda bits: (bits.T @ bits).ravel(),
        FINGERPRINT_BITS * FINGERPRINT_BITS,
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    parts = group_bits(
        cooccurrence, num_nodes, choose_part_count(num_nodes, max_distance)
    )
    groups = [group for part in parts for group in _split_histogram_groups(part)]
    histograms = _aggregate_counters(
        nodes_df,
        lambda bits: _compute_histograms(bits, groups),
        sum(1 << len(group) for group in groups),
    )
    planner = ProbePlanner(parts, histograms, num_nodes, max_distance)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from planner.signatures(batch["node"].to_numpy())

    # Hash many signatures into each bucket, sizing buckets to about half a tile.
    expected_probes = num_nodes * sum(
        num_probes for num_probes, _ in _plan_uniform_search(len(parts), max_distance)
    )
    num_tasks = get_parallelism(nodes_df.sparkSession)
    num_buckets = max(_BUCKETS_PER_TASK * num_tasks, 2 * expected_probes // tile_rows)
    nodes_df = nodes_df.repartition(
        num_tasks, "node"
    )  # This narrow table has few partitions; each would expand 50x.
    signature = F.xxhash64("part", "value")
    signatures_df = nodes_df.mapInArrow(
        emit_signatures, "part byte, value long, node long, is_probe boolean"
    ).select(
        F.pmod(signature, F.lit(num_buckets)).alias("bucket"),
        signature.alias("signature"),
        "node",
        "is_probe",
    )
    return group_bipartite_tiles(signatures_df, tile_rows).applyInArrow(
        lambda tile: _verify_tile(tile, max_distance), EDGE_SCHEMA
    )


def choose_part_count(num_nodes: int, max_distance: int) -> int:
    """Return the number of parts that minimizes the estimated search cost for random fingerprints.

    Fewer parts mean more probes but fewer candidates. The result stays below ``max_distance`` where possible, which
    leaves threshold budget to reallocate between parts.
    """

    def estimate_cost(num_parts: int) -> float:
        return sum(
            num_probes * (PROBE_COST + num_nodes / 2**width)
            for num_probes, width in _plan_uniform_search(num_parts, max_distance)
        )

    return min(
        range(1, max(min(2, max_distance + 1), max_distance - 1) + 1), key=estimate_cost
    )


def group_bits(
    cooccurrence: np.ndarray, num_nodes: int, num_parts: int
) -> list[np.ndarray]:
    """Split the bit positions into ``num_parts`` evenly sized parts, grouping correlated bits together.

    This concentrates skew in a few parts, which a search can skip. ``cooccurrence[i, j]`` is the number of
    fingerprints with both bits i and j set.
    """
    joint_prob = cooccurrence / max(num_nodes, 1)
    covariance = joint_prob - np.outer(np.diag(joint_prob), np.diag(joint_prob))
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    is_constant = np.diag(std_products) == 0
    correlation = np.abs(covariance) / np.maximum(std_products, 1e-12) + np.outer(
        is_constant, is_constant
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    parts = []
    for width in _split_evenly(FINGERPRINT_BITS, num_parts):
        part = []
        for _ in range(width):
            part.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(part or unassigned, unassigned)]
                        .sum(axis=0)
                        .argmax()
                    )
                )
            )
        parts.append(np.array(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost threshold for each part and query, using dynamic programming over the parts.

    ``costs[part, threshold + 1, query]`` covers thresholds from -1 to d. Each query's chosen thresholds sum to
    d - num_parts + 1.
    """
    num_parts, num_thresholds, num_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for part in range(1, num_parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(num_queries, num_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(num_queries)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


class ProbePlanner:
    """Chooses thresholds and generates signatures within a task. Its size is independent of the input size."""

    def __init__(
        self,
        parts: list[np.ndarray],
        histograms: np.ndarray,
        total: int,
        max_distance: int,
    ):
        self.parts = parts
        self.total = total
        self.max_distance = max_distance
        self._rings, offset = [], 0
        for part in parts:
            self._rings.append([])
            for group in _split_histogram_groups(part):
                frequencies = histograms[offset : offset + (1 << len(group))] / max(
                    total, 1
                )
                self._rings[-1].append((group, _rings(frequencies, max_distance)))
                offset += len(frequencies)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold for each part and fingerprint."""
        bits = _to_bit_matrix(fingerprints)
        costs = np.zeros((len(self.parts), self.max_distance + 2, len(fingerprints)))
        for part_index, part in enumerate(self.parts):
            probe_counts = np.array(
                [
                    float(_hamming_ball_size(len(part), radius))
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs[part_index, 1:] = (
                self._candidates(part_index, bits) + PROBE_COST * probe_counts[:, None]
            )
        return allocate_thresholds(costs)

    def signatures(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and part, plus a probe for every value within that part's threshold."""
        for part_index, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(fingerprints))
        ):
            yield from _generate_signatures(
                part_index, part, fingerprints, 0, is_probe=False
            )
            for radius in np.unique(thresholds[thresholds >= 0]):
                yield from _generate_signatures(
                    part_index,
                    part,
                    fingerprints[thresholds == radius],
                    radius,
                    is_probe=True,
                )

    def _candidates(self, part_index: int, bits: np.ndarray) -> np.ndarray:
        """Estimate the candidate count within each distance in a part, assuming its bit groups are independent."""
        counts_by_distance = np.zeros((self.max_distance + 1, len(bits)))
        counts_by_distance[0] = self.total
        for group, distance_table in self._rings[part_index]:
            distance_probs = distance_table[:, _pack_bit_group(bits, group)]
            counts_by_distance = np.stack(
                [
                    (counts_by_distance[: d + 1] * distance_probs[d::-1]).sum(axis=0)
                    for d in range(len(distance_probs))
                ]
            )
        return counts_by_distance.cumsum(axis=0)


def _generate_signatures(
    part_index: int,
    part: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
    is_probe: bool,
) -> Iterator[pa.RecordBatch]:
    bit_masks = [1 << int(bit) for bit in part]
    flip_masks = [
        sum(flipped)
        for num_flips in range(radius + 1)
        for flipped in combinations(bit_masks, num_flips)
    ]
    part_mask, *flip_masks = np.array([sum(bit_masks), *flip_masks], np.uint64).view(
        np.int64
    )
    batch_size = max(1, _ROWS_PER_BATCH // len(flip_masks))
    for start in range(0, len(fingerprints), batch_size):
        nodes = fingerprints[start : start + batch_size]
        values = ((nodes & part_mask)[:, None] ^ flip_masks).ravel()
        part_indices = np.full(len(values), part_index, np.int8)
        probe_flags = np.full(len(values), is_probe)
        yield pa.record_batch(
            {
                "part": part_indices,
                "value": values,
                "node": nodes.repeat(len(flip_masks)),
                "is_probe": probe_flags,
            }
        )


def _verify_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the probe-entry pairs that share a signature and are within ``max_distance``.

    Candidates are checked in passes of doubling size, and the first few passes connect most of a large cluster of
    near-duplicates. Pairs in the same component add nothing to the forest, so once a probe has few candidates outside
    its own component, it checks only those and stops.
    """
    signatures = tile["signature"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    forest = UnionFind(len(nodes))
    unsigned_nodes = nodes.view(np.uint64)

    def union_matches(
        probes: np.ndarray, probe_mask: np.ndarray, entries: np.ndarray, *ranges: tuple
    ) -> None:
        for starts, stops in ranges:
            counts = np.maximum(stops - starts, 0) * probe_mask
            for batch in batch_slices(lengths_to_offsets(counts), _ROWS_PER_BATCH):
                probe = probes[batch].repeat(counts[batch])
                entry = entries[concat_ranges(starts[batch], counts[batch])]
                is_match = (
                    np.bitwise_count(unsigned_nodes[probe] ^ unsigned_nodes[entry])
                    <= max_distance
                )
                forest.connect(probe[is_match], entry[is_match])

    entry_order = np.argsort(signatures[~is_probe])
    entry_signatures, entries, probes = (
        signatures[~is_probe][entry_order],
        node_indices[~is_probe][entry_order],
        node_indices[is_probe],
    )
    run_start, run_end = (
        np.searchsorted(entry_signatures, signatures[is_probe], side)
        for side in ("left", "right")
    )
    entry_run_starts = np.searchsorted(entry_signatures, entry_signatures)
    num_checked = 0
    while (is_pending := run_end - run_start > num_checked).any():
        probes, run_start, run_end = (
            probes[is_pending],
            run_start[is_pending],
            run_end[is_pending],
        )
        run_size = run_end - run_start
        pass_size = np.minimum(run_size - num_checked, num_checked + _FIRST_LOOK)
        pass_start = run_start + (probes * _STRIDE + num_checked) % run_size
        entry_keys = entry_run_starts << 32 | forest.roots[entries]
        probe_keys = run_start << 32 | forest.roots[probes]
        key_order = np.argsort(entry_keys)
        component_start, component_end = np.searchsorted(
            entry_keys[key_order], [probe_keys, probe_keys + 1]
        )
        is_last_pass = run_size - (component_end - component_start) <= pass_size
        union_matches(
            probes,
            is_last_pass,
            entries[key_order],
            (run_start, component_start),
            (component_end, run_end),
        )
        union_matches(
            probes,
            ~is_last_pass,
            entries,
            (pass_start, np.minimum(pass_start + pass_size, run_end)),
            (run_start, pass_start + pass_size - run_size),
        )
        run_end = np.where(is_last_pass, run_start, run_end)
        num_checked = 2 * num_checked + _FIRST_LOOK
    return forest.links(nodes)


def _aggregate_counters(
    nodes_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], num_counters: int
) -> np.ndarray:
    """Sum ``num_counters`` counters over all fingerprints. ``count_fn`` computes them from each batch's bit matrix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(num_counters, np.int64)
        for batch in batches:
            counters += count_fn(_to_bit_matrix(batch["node"].to_numpy())).astype(
                np.int64
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "n": counters[counters != 0]}
        )

    totals = (
        nodes_df.mapInArrow(count_partition, "counter long, n long")
        .groupBy("counter")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counters = np.zeros(num_counters)
    counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return counters


def _rings(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """For each distance and value, sum the frequencies of all values at exactly that Hamming distance from it."""
    distance_table = np.zeros((max_distance + 1, len(frequencies)))
    distance_table[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        distance_table[1:] += distance_table[
            :-1, np.arange(len(frequencies)) ^ 1 << bit
        ]
    return distance_table


def _compute_histograms(bits: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_pack_bit_group(bits, group), minlength=1 << len(group))
            for group in groups
        ]
    )


def _split_histogram_groups(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(np.float64)


def _pack_bit_group(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return (bits[:, group] @ 2.0 ** np.arange(len(group))).astype(np.int64)


def _plan_uniform_search(num_parts: int, max_distance: int) -> list[tuple[int, int]]:
    """Return the probe count and bit width of each part when thresholds are distributed evenly."""
    allocations = zip(
        _split_evenly(FINGERPRINT_BITS, num_parts),
        _split_evenly(max_distance + 1, num_parts),
    )
    return [
        (_hamming_ball_size(width, budget - 1), width) for width, budget in allocations
    ]


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [(total + i) // num_parts for i in range(num_parts)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
