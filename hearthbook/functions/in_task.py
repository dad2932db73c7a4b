"""Executor-side helpers that process Arrow batches where Spark has no built-in equivalent."""

import sys
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nfkc(texts: pd.Series) -> pd.Series:
    """Apply Unicode NFKC normalisation, which unifies half- and full-width characters."""
    return texts.str.normalize("NFKC")


def decode(raw_lines: pd.Series, encoding: str) -> pd.Series:
    """Decode bytes, including encodings Spark does not support. Invalid bytes become U+FFFD."""
    return raw_lines.map(lambda line: line.decode(encoding, errors="replace"))


def contract_edges(
    batches: Iterator[pd.DataFrame], seed: int, max_edges: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the root of its connected component within each chunk of edges.

    At most about ``max_edges`` edges are buffered at a time. Roots are chosen by a seeded hash,
    since choosing by name would shorten an alphabetical chain by only one node per pass. ``away``
    flags nodes that appear only in the chunk's ``neighbour`` column.
    """
    for edges in _iter_chunks(batches, max_edges):
        codes, node_ids = pd.factorize(
            np.concatenate([edges["node"], edges["neighbour"]])
        )
        priority = pd.util.hash_array(pd.util.hash_array(node_ids) + np.uint64(seed))
        priority_order = np.argsort(priority, kind="stable")
        node_ids = node_ids[priority_order]
        nodes, neighbours = np.split(np.argsort(priority_order)[codes], 2)
        is_neighbour_only = np.ones(len(node_ids), dtype=bool)
        is_neighbour_only[nodes] = False
        roots = label_components(len(node_ids), nodes, neighbours)
        yield pd.DataFrame(
            {"node": node_ids, "root": node_ids[roots], "away": is_neighbour_only}
        )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            buffer.append(batch.iloc[start : start + max_rows])
            row_count += len(buffer[-1])
            if row_count >= max_rows:
                yield pd.concat(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pd.concat(buffer)


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label components with vectorised union-find: link to lower roots, compress paths, repeat."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def bundle_legs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split sorted legs into same-day runs (``stretch``), and each run into per-account bundles.

    A run contains legs of either the two high-volume accounts or a single other account, and never
    spans Arrow batches. Runs and bundles are identified by their first leg. Each leg gets its
    bundle's ``size`` and its own index in it, ``place``. Where two bundles interleave, the ``mask``
    at index 0 is a bitmask over the run's legs, marking those that belong to the bundle.
    """
    for legs in batches:
        other_account = np.where(
            legs.pop("is_busy"), -1, pd.factorize(legs["account"])[0]
        )
        run_keys = legs[["pool", "seeks", "day"]].assign(other_account=other_account)
        run_number = run_keys.ne(run_keys.shift()).any(axis=1).cumsum()
        runs = legs["leg"].groupby(run_number)
        bundles = legs["leg"].groupby([run_number, legs["account"]])
        bundle_size = bundles.transform("size")
        bundle_offset = bundles.cumcount()
        run_size = runs.transform("size")
        run_offset = runs.cumcount()

        masks = np.full(len(legs), None)
        accounts = legs["account"].to_numpy()
        for idx in np.flatnonzero((bundle_offset == 0) & (bundle_size < run_size)):
            start = idx - run_offset.iat[idx]
            masks[idx] = np.packbits(
                accounts[start:][: run_size.iat[idx]] == accounts[idx]
            ).tobytes()
        group_ids = {
            "stretch": runs.transform("first"),
            "bundle": bundles.transform("first"),
        }
        yield legs.assign(
            **group_ids, size=bundle_size, place=bundle_offset, mask=masks
        )


@dataclass
class _LegBundle:
    name: str
    account: str
    day: int
    size: int
    mask: bytes | None
    used: int = 0

    def next_in_stretch(self) -> int:
        """Return the index within the run of this bundle's first unmatched leg."""
        return self.used if self.mask is None else self._positions[self.used]

    @cached_property
    def _positions(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(np.frombuffer(self.mask, np.uint8)))


class _CandidateQueue:
    """Queue of a pool's candidate runs that are still within the matching window.

    All unmatched legs in skipped runs belong to one account, because a probe from any other account
    would consume them first. Each run is therefore skipped at most once.
    """

    def __init__(self) -> None:
        self.passed, self.waiting = deque(), deque()

    def forget_before(self, day: int) -> None:
        for queue in (self.passed, self.waiting):
            while queue and queue[0][0].day < day:
                queue.popleft()

    def earliest_for(self, account: str) -> list[_LegBundle]:
        """Return other accounts' bundles with unmatched legs, from the first run that has any."""
        while self.passed and not _open(self.passed[0]):
            self.passed.popleft()
        if self.passed and (eligible := _open(self.passed[0], account)):
            return eligible
        while self.waiting:
            if eligible := _open(self.waiting[0], account):
                return eligible
            self.passed.append(self.waiting.popleft())
        return []


def allocate_offers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Greedily match each probe bundle to the earliest unmatched candidates from other accounts.

    Bundles must be sorted by pool and ``turn``, with each candidate (``offer``) before the first
    probe (``seeker``) that can match it. Only candidates that are still available are buffered.
    """
    output_columns = [
        "seeker",
        "seeker_place",
        "offer",
        "offer_place",
        "size",
        "days_apart",
    ]
    input_columns = [
        "pool",
        "turn",
        "seeks",
        "stretch",
        "bundle",
        "account",
        "day",
        "size",
        "mask",
    ]
    pairs = _match_pools(
        row
        for batch in batches
        for row in zip(*(batch[name] for name in input_columns))
    )
    while chunk := list(islice(pairs, 10_000)):
        yield pd.DataFrame(chunk, columns=output_columns)


def _match_pools(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, pool in groupby(rows, itemgetter(0)):
        candidates = _CandidateQueue()
        for (window_start, is_probe, _), run_rows in groupby(pool, itemgetter(1, 2, 3)):
            run = [_LegBundle(*row[4:]) for row in run_rows]
            candidates.forget_before(window_start)
            if is_probe:
                yield from _match_legs(run, candidates)
            else:
                candidates.waiting.append(run)


def _match_legs(
    probes: list[_LegBundle], candidates: _CandidateQueue
) -> Iterator[tuple]:
    """Match legs in bulk, or one at a time where a third account makes their order matter."""
    while True:
        lookups = (
            (probe, candidates.earliest_for(probe.account)) for probe in _open(probes)
        )
        options = [(probe, eligible) for probe, eligible in lookups if eligible]
        if not options:
            return
        probe_accounts = {probe.account for probe, _ in options}
        uncontested = [
            opt
            for opt in options
            if len(probe_accounts) == 1 or opt[1][0].account in probe_accounts
        ]
        probe, eligible = (
            uncontested[0]
            if uncontested
            else min(options, key=lambda opt: opt[0].next_in_stretch())
        )
        candidate = min(eligible, key=_LegBundle.next_in_stretch)
        count = 1
        if uncontested and len(eligible) == 1:
            count = min(probe.size - probe.used, candidate.size - candidate.used)
        yield probe.name, probe.used, candidate.name, candidate.used, count, candidate.day - probe.day
        probe.used += count
        candidate.used += count


def _open(
    run: list[_LegBundle], exclude_account: str | None = None
) -> list[_LegBundle]:
    return [
        bundle
        for bundle in run
        if bundle.used < bundle.size and bundle.account != exclude_account
    ]


class _CandidateSegmentTree:
    """Segment tree over one day's candidates, ordered by amount for O(log n) range queries.

    Each node stores the indices of its first unmatched candidate and of the first from a different
    account. One of the two is the earliest eligible match, regardless of the probe's account.
    """

    def __init__(self, candidates: list[tuple]) -> None:
        self.offers = candidates
        self.day = candidates[0].day
        self.size = len(candidates)
        amount_order = sorted(range(self.size), key=lambda idx: candidates[idx].amount)
        self.amounts = [candidates[idx].amount for idx in amount_order]
        self.leaves = {idx: leaf for leaf, idx in enumerate(amount_order, self.size)}
        self.nodes = [[] for _ in candidates] + [[idx] for idx in amount_order]
        for node in range(self.size - 1, 0, -1):
            self._refresh(node)

    def take(self, probe: tuple) -> tuple | None:
        """Pop the first candidate from another account within the probe's amount range, if any."""
        left = self.size + bisect_left(self.amounts, probe.lowest)
        right = self.size + bisect_right(self.amounts, probe.highest)
        in_range = []
        while left < right:
            if left % 2:
                in_range += self.nodes[left]
            if right % 2:
                in_range += self.nodes[right - 1]
            left, right = (left + 1) // 2, right // 2
        if not (eligible := self._not_of(probe.account, in_range)):
            return None
        node = self.leaves[first_idx := min(eligible)]
        self.nodes[node] = []
        while node := node // 2:
            self._refresh(node)
        return self.offers[first_idx]

    def _refresh(self, node: int) -> None:
        unmatched = sorted(self.nodes[2 * node] + self.nodes[2 * node + 1])
        from_other_accounts = (
            self._not_of(self.offers[unmatched[0]].account, unmatched)
            if unmatched
            else []
        )
        self.nodes[node] = unmatched[:1] + from_other_accounts[:1]

    def _not_of(self, account: str, indices: list[int]) -> list[int]:
        return [idx for idx in indices if self.offers[idx].account != account]


def allocate_in_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match each probe to the earliest unmatched candidate of another account in its amount range.

    Legs must be sorted like the bundles in ``allocate_offers``. Only days within the matching
    window are buffered.
    """
    pairs = _match_pools_in_range(
        leg for batch in batches for leg in batch.itertuples(index=False)
    )
    while chunk := list(islice(pairs, 10_000)):
        yield pd.DataFrame(chunk, columns=["seeker", "offer", "days_apart"])


def _match_pools_in_range(legs: Iterator[tuple]) -> Iterator[tuple]:
    for _, pool in groupby(legs, attrgetter("pool")):
        daily_trees = deque()
        for (window_start, is_probe), group in groupby(
            pool, attrgetter("turn", "seeks")
        ):
            while daily_trees and daily_trees[0].day < window_start:
                daily_trees.popleft()
            if not is_probe:
                daily_trees.append(_CandidateSegmentTree(list(group)))
                continue
            for probe in group:
                for tree in daily_trees:
                    if candidate := tree.take(probe):
                        yield probe.leg, candidate.leg, candidate.day - probe.day
                        break
