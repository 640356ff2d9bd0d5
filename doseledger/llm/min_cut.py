"""Binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence

ResidualGraph = list[dict[int, int]]


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    Args:
        terminal_capacities: Each node's capacity from the source if positive, or to the sink if negative.
        edges: Undirected edges as ``(node, node, capacity)``, where capacity is the cost of cutting the edge.
    """
    excess = list(terminal_capacities)
    residuals: ResidualGraph = [{} for _ in excess]
    for a, b, capacity in edges:
        residuals[a][b] = residuals[b][a] = residuals[a].get(b, 0) + capacity
    while True:
        sources = [node for node, capacity in enumerate(excess) if capacity > 0]
        level_graph = _build_level_graph(sources, residuals)
        if all(excess[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(excess))]
        for source in sources:
            _push_blocking_flow(source, excess, residuals, level_graph)


def _build_level_graph(
    sources: list[int], residuals: ResidualGraph
) -> dict[int, list[int]]:
    """Map each node reachable in the residual graph to its neighbours at the next BFS level."""
    levels = dict.fromkeys(sources, 0)
    queue = list(sources)
    level_graph = {}
    for node in queue:
        next_level = levels[node] + 1
        level_graph[node] = successors = []
        for neighbour, capacity in residuals[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = next_level
                queue.append(neighbour)
            if capacity and levels[neighbour] == next_level:
                successors.append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    excess: list[int],
    residuals: ResidualGraph,
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow from ``source`` until it has no excess or no augmenting path in the level graph (Dinic's algorithm)."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residuals[a][b] for a, b in path_edges)
            )
            excess[source] -= flow
            excess[node] += flow
            for a, b in path_edges:
                residuals[a][b] -= flow
                residuals[b][a] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
        elif residuals[node][successor := level_graph[node][-1]] and (
            level_graph[successor] or excess[successor] < 0
        ):
            path.append(successor)
        else:
            level_graph[node].pop()
