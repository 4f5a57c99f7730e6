"""Brute-force reference implementations of the library's optimized algorithms."""

import math
from collections import defaultdict


def haversine_km(point1: tuple, point2: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = map(math.radians, point1), map(math.radians, point2)
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(haversine)))


def jaro(left: str, right: str) -> float:
    window = max(max(len(left), len(right)) // 2 - 1, 0)
    matched_indices = []
    for i, char in enumerate(left):
        candidates = range(max(0, i - window), min(len(right), i + window + 1))
        matched_indices += [
            j for j in candidates if right[j] == char and j not in matched_indices
        ][:1]
    if not matched_indices:
        return 0.0
    matches = len(matched_indices)
    transpositions = (
        sum(
            right[a] != right[b]
            for a, b in zip(matched_indices, sorted(matched_indices))
        )
        // 2
    )
    return (
        matches / len(left)
        + matches / len(right)
        + (matches - transpositions) / matches
    ) / 3


def jaro_winkler(left: str, right: str) -> float:
    similarity = jaro(left, right)
    prefix_len = max(
        size
        for size in range(min(4, len(left), len(right)) + 1)
        if left[:size] == right[:size]
    )
    return (
        similarity + 0.1 * prefix_len * (1 - similarity)
        if round(similarity, 9) > 0.7
        else similarity
    )


def subsequence_ratio(left: str, right: str) -> float:
    lcs = defaultdict(int)
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            lcs[i, j] = (
                lcs[i - 1, j - 1] + 1 if a == b else max(lcs[i - 1, j], lcs[i, j - 1])
            )
    return 2 * lcs[len(left), len(right)] / len(left + right) if left + right else 1.0


def hamming(left: str, right: str) -> int:
    return sum(a != b for a, b in zip(left, right)) + abs(len(left) - len(right))


def edit_distance(left: str, right: str, swaps: bool = False) -> int:
    dist = {(i, j): i + j for i in range(len(left) + 1) for j in range(len(right) + 1)}
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            dist[i, j] = min(
                dist[i - 1, j] + 1, dist[i, j - 1] + 1, dist[i - 1, j - 1] + (a != b)
            )
            swap_i = left.rfind(b, 0, i - 1)
            swap_j = right.rfind(a, 0, j - 1)
            if swaps and min(swap_i, swap_j) >= 0:
                dist[i, j] = min(
                    dist[i, j], dist[swap_i, swap_j] + (i - swap_i) + (j - swap_j) - 3
                )
    return dist[len(left), len(right)]


def damerau(left: str, right: str) -> int:
    return edit_distance(left, right, swaps=True)


def trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def hops_from(start: object, edges: list[tuple]) -> dict:
    """Return the shortest directed path length from `start` to each reachable node."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for successor in adjacency[node]:
            if successor not in hops:
                hops[successor] = hops[node] + 1
                queue.append(successor)
    return hops


def components(edges: list[tuple]) -> set[frozenset]:
    """Return the connected components with at least two nodes."""
    undirected_edges = [
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    ]
    unvisited = {src for src, _ in undirected_edges}
    result = set()
    while unvisited:
        component = frozenset(hops_from(unvisited.pop(), undirected_edges))
        result.add(component)
        unvisited -= component
    return result


def greedy_assignment(ordered_pairs: list[tuple]) -> set[tuple]:
    assignments = {}
    for left, right in ordered_pairs:
        if left not in assignments and right not in assignments.values():
            assignments[left] = right
    return set(assignments.items())
