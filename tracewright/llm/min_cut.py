"""Binary labelling by a minimum cut (Greig, Porteous and Seheult 1989)."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total gain of true nodes minus the total weight of cut edges.

    A positive gain is the capacity of an arc from the source, and a negative gain that of an arc to the
    sink. Flow is pushed along shortest augmenting paths until none remain. Nodes still reachable from the
    source are labelled true, so ties are resolved to the labelling with the fewest true nodes.
    """
    excess = list(gains)
    residual = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    # Nodes visited by a failed search can never reach the sink again, so later searches skip them.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
            else:
                _augment_flow(start, end, parents, excess, residual)
    return source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], source_side: list[bool]
) -> tuple[dict, int | None]:
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment_flow(
    start: int, end: int, parents: dict, excess: list[int], residual: list[dict]
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
