"""Brute-force reference graph algorithms on ``(src, dst)`` edge lists; ``dst`` may be None."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np


def get_pages(edges):
    return sorted({page for edge in edges for page in edge if page is not None})


def get_targets(edges):
    targets = defaultdict(set)
    for src, dst in edges:
        if dst is not None:
            targets[src].add(dst)
    return targets


def get_referrers(edges):
    return get_targets([(dst, src) for src, dst in edges if dst is not None])


def get_neighbours(edges):
    pairs = [(src, dst) for src, dst in edges if dst not in (None, src)]
    return get_targets(pairs + [(dst, src) for src, dst in pairs])


def bfs_distances(start, adjacency):
    """Return the hop distance to every page reachable from ``start`` in ``adjacency``."""
    distances, queue = {start: 0}, [start]
    for page in queue:
        for neighbour in adjacency[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


def connected_components(edges):
    neighbours = get_neighbours(edges)
    return {page: set(bfs_distances(page, neighbours)) for page in get_pages(edges)}


def strong_components(edges):
    targets = get_targets(edges)
    referrers = get_referrers(edges)
    return {
        page: bfs_distances(page, targets).keys()
        & bfs_distances(page, referrers).keys()
        for page in get_pages(edges)
    }


def peel(pages, adjacency, minimum):
    """Repeatedly remove pages with fewer than ``minimum`` remaining neighbours (k-core peeling).

    Return the iteration in which each page was removed, and the set of remaining pages.
    """
    remaining, removed_at, iteration = set(pages), {}, 0
    while to_remove := {
        page for page in remaining if len(adjacency[page] & remaining) < minimum
    }:
        iteration += 1
        removed_at.update(dict.fromkeys(to_remove, iteration))
        remaining -= to_remove
    return removed_at, remaining


def adjacency_matrix(edges):
    """Return the link counts from each source (row) to each target (column), ordered by page id."""
    page_index = {page: index for index, page in enumerate(get_pages(edges))}
    matrix = np.zeros((len(page_index), len(page_index)))
    for src, dst in edges:
        if dst is not None:
            matrix[page_index[src], page_index[dst]] += 1
    return matrix


def transition_matrix(edges, restart):
    """Return random-walk transition probabilities; dangling pages use the ``restart`` weights."""
    links = adjacency_matrix(edges)
    links[links.sum(axis=1) == 0] = restart
    return links / links.sum(axis=1, keepdims=True)


def betweenness(edges):
    targets = get_targets(edges)
    referrers = get_referrers(edges)
    pages = get_pages(edges)
    dist = {page: bfs_distances(page, targets) for page in pages}
    num_paths = {}
    for start in pages:
        for end, hops in dist[start].items():
            predecessors = [
                page for page in referrers[end] if dist[start].get(page) == hops - 1
            ]
            num_paths[start, end] = (
                sum(num_paths[start, page] for page in predecessors) or 1
            )
    scores = dict.fromkeys(pages, 0.0)
    for start, via, end in permutations(pages, 3):
        if via in dist[start] and end in dist[via]:
            if dist[start][via] + dist[via][end] == dist[start][end]:
                scores[via] += (
                    num_paths[start, via] * num_paths[via, end] / num_paths[start, end]
                )
    return scores


def brandes_betweenness(edges):
    """Compute exact betweenness (Brandes) for graphs too large for :func:`betweenness`."""
    pages = get_pages(edges)
    src, dst = np.searchsorted(
        pages, sorted({edge for edge in edges if edge[1] is not None})
    ).T
    scores = np.zeros(len(pages))
    degrees = np.bincount(src, minlength=len(pages))
    for start in np.unique(src):
        num_paths = np.zeros(len(pages))
        dependency = np.zeros(len(pages))
        layers = []
        frontier = np.bincount([start], minlength=len(pages))
        while frontier.any():
            num_paths += frontier
            edge_ids = np.flatnonzero(np.repeat(frontier > 0, degrees))
            edge_ids = edge_ids[num_paths[dst[edge_ids]] == 0]
            layers.append((src[edge_ids], dst[edge_ids]))
            frontier = np.bincount(dst[edge_ids], num_paths[src[edge_ids]], len(pages))
        for pred, succ in layers[:0:-1]:
            np.add.at(
                dependency,
                pred,
                num_paths[pred] / num_paths[succ] * (1 + dependency[succ]),
            )
        scores += dependency
    return dict(zip(pages, scores))


def cuts(edges):
    """Find the articulation points.

    Each result holds the page, the number of components that its removal splits its component
    into, and the number of pages outside the largest of them.
    """
    cut_vertices = []
    neighbours = get_neighbours(edges)
    for page in get_pages(edges):
        subgraph = get_neighbours([edge for edge in edges if page not in edge])
        sizes = list(
            map(len, {frozenset(bfs_distances(v, subgraph)) for v in neighbours[page]})
        )
        if len(sizes) > 1:
            cut_vertices.append((page, len(sizes), sum(sizes) - max(sizes)))
    return cut_vertices


def modularity(edges, community):
    neighbours = get_neighbours(edges)
    total_degree = sum(map(len, neighbours.values()))
    intra_degree = sum(
        community[a] == community[b] for a in neighbours for b in neighbours[a]
    )
    volumes = Counter(community[a] for a in neighbours for _ in neighbours[a])
    return intra_degree / total_degree - sum(
        (vol / total_degree) ** 2 for vol in volumes.values()
    )


def split_by_time(events, horizon):
    """Return each source's targets before the last ``horizon``, and the pairs seen within it."""
    cutoff = max(seen_at for *_, seen_at in events) - horizon
    train = get_targets(
        [(src, dst) for src, dst, seen_at in events if seen_at < cutoff]
    )
    return dict(train), {
        (src, dst) for src, dst, seen_at in events if seen_at >= cutoff
    }


def most_popular_suggestions(adjacency, n):
    popularity = Counter(dst for targets in adjacency.values() for dst in targets)
    ranked = sorted(popularity, key=lambda page: (-popularity[page], -page))
    return {
        (src, dst)
        for src, targets in adjacency.items()
        for dst in islice(
            (page for page in ranked if page != src and page not in targets), n
        )
    }


def propagate_topic_labels(edges, labels, max_updates):
    neighbours = get_neighbours(edges)
    topics = dict(labels)
    update_counts = Counter()
    while True:
        updates = {}
        for page in neighbours.keys() - labels.keys():
            votes = Counter()
            for neighbour in neighbours[page] & topics.keys():
                weight = math.ceil(1e6 / math.sqrt(len(neighbours[neighbour])))
                votes[topics[neighbour]] += weight * (2 if neighbour in labels else 1)
            if votes and update_counts[page] < max_updates:
                updates[page] = max(zip(votes.values(), votes))[1]
        if not updates:
            return topics
        topics |= updates
        update_counts.update(updates.keys())
