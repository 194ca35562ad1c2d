"""Computes per-source targets from aggregate sizes and allocates them to membership patterns."""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

# Number of increasing per-word cost tiers in each pass over a pattern.
STEPS_PER_PASS = 4


def allocate_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate `total` by weight, redistributing any excess over `max_repeats` times a source's size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_sources = [source for source in sizes if weights.get(source, 0) > 0]
    uncapped_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = total * weights[source] / max(uncapped_weight, weights[source])
        targets[source] = min(share, float(max_repeats * sizes[source]))
        if targets[source] < share:
            total -= targets[source]
            uncapped_weight -= weights[source]
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Arc, int]:
    """Return the word count each pattern supplies to each of its sources, using min-cost max-flow.

    A pattern's capacity is split into tiers of increasing cost, so the cost of repetition is
    convex. All other arcs have zero cost. The shortest augmenting path therefore starts in the
    cheapest tier with residual capacity, and successive shortest paths fill the tiers in order.
    """
    graph = _ResidualGraph(quotas)
    for step in range(max_repeats * STEPS_PER_PASS):
        for pattern, size in sizes.items():
            capacity = (
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            )
            while capacity and (path := graph.find_path(pattern)):
                capacity -= graph.augment(path, capacity)
    return {
        (pattern, source): flow
        for source, suppliers in graph.suppliers.items()
        for pattern, flow in suppliers.items()
    }


class _ResidualGraph:
    """Tracks the current flow. In a path, each arc frees capacity for the next by rerouting flow."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = dict(quotas)
        self.suppliers: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        # Sources with no path to an unmet quota. Safe to cache, as augmenting never creates one.
        self._exhausted: set[Source] = set()

    def find_path(self, start: Pattern) -> list[Arc]:
        visited: set[Source] = set()
        queued = {start}
        queue = deque([(start, [])])
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in visited or source in self._exhausted:
                    continue
                extended_path = [*path, (pattern, source)]
                if self.unmet[source]:
                    return extended_path
                visited.add(source)
                neighbours = [
                    supplier
                    for supplier in self.suppliers[source]
                    if supplier not in queued
                ]
                queued.update(neighbours)
                queue.extend((neighbour, extended_path) for neighbour in neighbours)
        self._exhausted |= visited
        return []

    def augment(self, path: list[Arc], limit: int) -> int:
        """Push the bottleneck flow along `path`, capped at `limit`, and return the amount."""
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        sink = path[-1][1]
        reverse_capacities = (
            self.suppliers[source][pattern] for pattern, source in reverse_arcs
        )
        flow = min(limit, self.unmet[sink], *reverse_capacities)
        self.unmet[sink] -= flow
        for pattern, source in path:
            self.suppliers[source][pattern] = (
                self.suppliers[source].get(pattern, 0) + flow
            )
        for pattern, source in reverse_arcs:
            self.suppliers[source][pattern] -= flow
            if not self.suppliers[source][pattern]:
                del self.suppliers[source][pattern]
        return flow
