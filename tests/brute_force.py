"""Brute-force reference implementations of the graph analyses. A graph maps each page to its target list."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, count, permutations


def simple_graph(graph):
    return {page: set(targets) - {page} for page, targets in graph.items()}


def reverse(graph):
    sources = {page: set() for page in graph}
    for page, targets in graph.items():
        for target in targets:
            sources[target].add(page)
    return sources


def undirected(graph):
    sources = reverse(simple_graph(graph))
    return {
        page: targets | sources[page] for page, targets in simple_graph(graph).items()
    }


def distances(graph, start):
    depth, queue = {start: 0}, [start]
    for page in queue:
        for target in graph.get(page, ()):
            if target not in depth:
                depth[target] = depth[page] + 1
                queue.append(target)
    return depth


def page_rank(graph, restart_pages, iterations=20):
    restart = {page: (page in restart_pages) / len(restart_pages) for page in graph}
    scores = restart
    for _ in range(iterations):
        dangling_mass = sum(scores[page] for page in graph if not graph[page])
        inflow = dict.fromkeys(graph, 0.0)
        for page, targets in graph.items():
            for target in targets:
                inflow[target] += scores[page] / len(targets)
        scores = {
            p: 0.15 * restart[p] + 0.85 * (inflow[p] + dangling_mass * restart[p])
            for p in graph
        }
    return scores


def hubs_and_authorities(graph, iterations=10):
    def propagate_scores(scores, neighbours):
        sums = {
            page: sum(scores[other] for other in adjacent)
            for page, adjacent in neighbours.items()
        }
        total = sum(sums.values()) or 1
        return {page: value / total for page, value in sums.items()}

    hubs = dict.fromkeys(graph, 1.0)
    for _ in range(iterations):
        authorities = propagate_scores(hubs, reverse(simple_graph(graph)))
        hubs = propagate_scores(authorities, simple_graph(graph))
    return hubs, authorities


def connected_components(graph):
    neighbours, components = undirected(graph), {}
    for page in sorted(graph):
        if page not in components:
            component = distances(neighbours, page)
            components |= dict.fromkeys(component, (page, len(component)))
    return components


def strong_components(graph):
    reachable = {page: set(distances(graph, page)) for page in graph}
    components = {
        page: {other for other in reachable[page] if page in reachable[other]}
        for page in graph
    }
    _, core_id = max(
        (len(component), min(component)) for component in components.values()
    )

    def classify_region(page):
        if core_id in reachable[page]:
            return "core" if page in reachable[core_id] else "in"
        return "out" if page in reachable[core_id] else "other"

    return {
        page: (min(component), len(component), classify_region(page))
        for page, component in components.items()
    }


def click_depth(graph):
    in_degrees = Counter(target for targets in graph.values() for target in targets)
    depth = distances(graph, max(graph, key=lambda page: (in_degrees[page], page)))

    def find_predecessor(page, sources):
        return min(
            (s for s in sources if s in depth and depth[s] + 1 == depth[page]),
            default=None,
        )

    return {
        page: (depth.get(page), find_predecessor(page, sources))
        for page, sources in reverse(graph).items()
    }


def orphan_cascade(graph, sources):
    removed = {}
    for iteration in count(1):
        linked = {
            target for page in graph if page not in removed for target in graph[page]
        }
        orphans = sources - linked - removed.keys()
        if not orphans:
            return removed
        removed |= dict.fromkeys(orphans, iteration)


def core(graph, min_degree):
    neighbours, remaining = undirected(graph), set(graph)
    while low_degree := {
        page for page in remaining if len(neighbours[page] & remaining) < min_degree
    }:
        remaining -= low_degree
    return {page: len(neighbours[page] & remaining) for page in remaining}


def resolve_redirects(graph):
    redirects = {
        page: min(targets)
        for page, targets in simple_graph(graph).items()
        if len(targets) == 1
    }

    def resolve(page):
        visited = set()
        while page in redirects and page not in visited:
            visited.add(page)
            page = redirects[page]
        return (None, None) if page in redirects else (page, len(visited))

    return {page: resolve(page) for page in redirects}


def resolved_in_degree(graph):
    final_targets = {
        page: target
        for page, (target, _) in resolve_redirects(graph).items()
        if target is not None
    }
    remaining = graph.keys() - final_targets.keys()
    direct = Counter(target for targets in graph.values() for target in targets)
    resolved = Counter(
        final_targets.get(target, target)
        for page in remaining
        for target in graph[page]
    )
    return {page: (direct[page], resolved[page]) for page in remaining}


def triangles(graph):
    neighbours = undirected(graph)

    def compute_clustering_stats(adjacent):
        closed = [b in neighbours[a] for a, b in combinations(adjacent, 2)]
        return len(adjacent), sum(closed), sum(closed) / max(len(closed), 1)

    return {
        page: compute_clustering_stats(adjacent)
        for page, adjacent in neighbours.items()
    }


def betweenness(graph):
    sources = reverse(simple_graph(graph))
    depth = {page: distances(graph, page) for page in graph}
    paths = {page: {page: 1} for page in graph}
    for start, distance in depth.items():
        for page in list(distance)[1:]:
            predecessors = [
                s for s in sources[page] if distance.get(s) == distance[page] - 1
            ]
            paths[start][page] = sum(paths[start][s] for s in predecessors)
    scores = dict.fromkeys(graph, 0.0)
    for start, middle, end in permutations(graph, 3):
        if middle in depth[start] and end in depth[middle]:
            on_shortest_path = (
                depth[start][middle] + depth[middle][end] == depth[start][end]
            )
            scores[middle] += (
                on_shortest_path
                * paths[start][middle]
                * paths[middle][end]
                / paths[start][end]
            )
    return scores


def accumulated_betweenness(graph):
    """Compute ``betweenness`` with Brandes' algorithm (2001), which is fast enough for a thousand pages."""
    targets = simple_graph(graph)
    scores = dict.fromkeys(graph, 0.0)
    for start in graph:
        depth, paths, dependency = (
            distances(targets, start),
            Counter({start: 1}),
            Counter(),
        )
        edges = [
            (page, target)
            for page in depth
            for target in targets[page]
            if depth[target] > depth[page]
        ]
        for page, target in edges:
            paths[target] += paths[page]
        for page, target in reversed(edges):
            dependency[page] += paths[page] / paths[target] * (1 + dependency[target])
        for page in dependency.keys() - {start}:
            scores[page] += dependency[page]
    return scores


def modularity(graph, community):
    edges = [
        (page, other)
        for page, adjacent in undirected(graph).items()
        for other in adjacent
    ]
    n_internal = sum(community[page] == community[other] for page, other in edges)
    volumes = Counter(community[page] for page, _ in edges)
    return n_internal / len(edges) - sum(
        (volume / len(edges)) ** 2 for volume in volumes.values()
    )
