"""Binary graph labelling by minimum s-t cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling: True for each node on the source side of the minimum cut.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge to the sink. Its
    cost applies if the node ends up on the opposite side. Each `(a, b, capacity)` in `edges` costs its capacity if its
    endpoints are on different sides. Ties are broken in favour of the cut with the fewest source-side nodes.

    Computes the maximum flow with shortest augmenting paths, augmenting all paths in one BFS tree per iteration.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        parents = _find_reachable(terminal_residual, residual)
        sink_neighbours = [node for node in parents if terminal_residual[node] < 0]
        if not sink_neighbours:
            return [node in parents for node in range(len(terminal_residual))]
        for end in sink_neighbours:
            _augment(end, parents, terminal_residual, residual)


def _find_reachable(
    terminal_residual: list[int], residual: list[dict[int, int]]
) -> dict[int, int | None]:
    """Run a breadth-first search from the source and map each reachable node to its parent."""
    parents = {
        node: None for node, capacity in enumerate(terminal_residual) if capacity > 0
    }
    queue = list(parents)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents


def _augment(
    end: int,
    parents: dict[int, int | None],
    terminal_residual: list[int],
    residual: list[dict[int, int]],
) -> None:
    """Push the bottleneck flow along the BFS path from the source through `end` to the sink."""
    path = []
    start = end
    flow = -terminal_residual[end]
    while flow and (parent := parents[start]) is not None:
        path.append((parent, start))
        start, flow = parent, min(flow, residual[parent][start])
    flow = min(flow, max(terminal_residual[start], 0))
    terminal_residual[start] -= flow
    terminal_residual[end] += flow
    for parent, child in path:
        residual[parent][child] -= flow
        residual[child][parent] += flow
    if terminal_residual[end] < 0:
        # The path is saturated, so detach this node to stop its descendants from traversing it again.
        parents[end] = None
