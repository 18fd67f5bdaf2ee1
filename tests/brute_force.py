"""Brute-force reference implementations, written from the algorithm definitions and used as test oracles."""

import io
import json
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import zstandard


def distance_matrix(points, others=None):
    others = points if others is None else others
    return np.array([np.sqrt(((others - point) ** 2).sum(axis=1)) for point in points])


def nearest_neighbors(points, count):
    """Return the indices and distances of each point's nearest neighbors, breaking ties by lowest index."""
    distances = distance_matrix(points)
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[
        :, : min(count, len(points) - 1)
    ]
    return indices, np.take_along_axis(distances, indices, axis=1)


def membership_strengths(distances, n_neighbors):
    rho = min((distance for distance in distances if distance > 0), default=0)
    shifted = np.maximum(distances - rho, 0)
    if not (shifted == 0).sum() < math.log2(n_neighbors) < len(shifted):
        return (shifted == 0).astype(float)
    low, high = 1e-30, 1e30
    for _ in range(70):
        sigma = math.sqrt(low * high)
        low, high = (
            (low, sigma)
            if np.exp(-shifted / sigma).sum() > math.log2(n_neighbors)
            else (sigma, high)
        )
    return np.exp(-shifted / sigma)


def fuzzy_weights(nums, points, n_neighbors):
    weights = {}
    for num, indices, distances in zip(nums, *nearest_neighbors(points, n_neighbors)):
        for neighbor, strength in zip(
            nums[indices], membership_strengths(distances, n_neighbors)
        ):
            edge = min(num, neighbor), max(num, neighbor)
            weights[edge] = 1 - (1 - weights.get(edge, 0)) * (1 - strength)
    return weights


def pca_projection(points, n_components):
    centred = points - points.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False).Vh[:n_components]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def retention(vectors, coords, count=60):
    """Return the mean fraction of nearest neighbors in ``coords`` that are also nearest neighbors in ``vectors``."""
    distances = distance_matrix(vectors)
    radii = np.sort(distances, axis=1)[:, count, None]
    return (
        np.take_along_axis(distances, nearest_neighbors(coords, count)[0], axis=1)
        <= radii
    ).mean()


def sampled_retention(vectors, coords, count=60, every=10):
    """Compute :func:`retention` on a sample of points, for tables too large for a full distance matrix."""

    def squared_distances(points):
        norms = (points**2).sum(axis=1)
        squared = norms[::every, None] + norms - 2 * points[::every] @ points.T
        squared[np.arange(len(squared)), np.arange(0, len(points), every)] = np.inf
        return squared

    distances = squared_distances(vectors)
    radii = np.partition(distances, count - 1)[:, count - 1, None] + 1e-9
    return (
        np.take_along_axis(
            distances, np.argpartition(squared_distances(coords), count)[:, :count], 1
        )
        <= radii
    ).mean()


def core_distances(points, min_samples):
    return np.sort(distance_matrix(points), axis=1)[
        :, min(min_samples, len(points)) - 1
    ]


def mutual_reachability_matrix(points, min_samples):
    core_dists = np.maximum(core_distances(points, min_samples), 1e-9)
    return np.maximum(distance_matrix(points), np.maximum.outer(core_dists, core_dists))


def minimum_spanning_tree(weights):
    """Return the ``(weight, a, b)`` edges of a minimum spanning tree of a dense weight matrix, by ascending weight."""
    unvisited = np.arange(len(weights)) > 0
    min_weights = weights[0].copy()
    source = np.zeros(len(weights), int)
    edges = []
    while unvisited.any():
        point = np.where(unvisited, min_weights, np.inf).argmin()
        edges.append((min_weights[point], source[point], point))
        unvisited[point] = False
        source[weights[point] < min_weights] = point
        min_weights = np.minimum(min_weights, weights[point])
    return sorted(edges)


def connected_components(nodes, edges):
    components = {node: [node] for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger += smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        set(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    ]


@dataclass(eq=False)
class Cluster:
    points: set
    parent: "Cluster | None" = None
    birth_weight: float | None = None
    stability: float = 0.0
    children: list = field(default_factory=list)


def build_hierarchy(nodes, edges, min_size):
    """Return all clusters, root first, formed by removing ``(weight, a, b)`` edges in descending weight order."""
    clusters = [Cluster(set(nodes))]
    for cluster in clusters:
        remaining, cluster_edges = cluster.points, edges
        while remaining:
            cluster_edges = [
                edge
                for edge in cluster_edges
                if edge[1] in remaining and edge[2] in remaining
            ]
            weight = max(cluster_edges)[0]
            components = connected_components(
                remaining, [edge[1:] for edge in cluster_edges if edge[0] < weight]
            )
            large_components = [
                component for component in components if len(component) >= min_size
            ]
            retained = large_components[0] if len(large_components) == 1 else set()
            cluster.stability += len(remaining - retained) * (
                1 / weight - 1 / (cluster.birth_weight or math.inf)
            )
            if len(large_components) > 1:
                cluster.children = [
                    Cluster(component, cluster, weight)
                    for component in large_components
                ]
                clusters += cluster.children
            remaining = retained
    return clusters


def select_clusters(cluster, max_size):
    descendants = [
        c for child in cluster.children for c in select_clusters(child, max_size)
    ]
    eligible = cluster.parent is not None and len(cluster.points) <= max_size
    return (
        [cluster]
        if eligible and cluster.stability >= sum(c.stability for c in descendants)
        else descendants
    )


def build_point_hierarchy(nums, points, min_samples, min_size):
    nums = nums.tolist()
    edges = [
        (float(weight), nums[a], nums[b])
        for weight, a, b in minimum_spanning_tree(
            mutual_reachability_matrix(points, min_samples)
        )
    ]
    return build_hierarchy(nums, edges, min_size)


def assign_topics(root, max_size):
    labels = dict.fromkeys(root.points, -1)
    for topic, cluster in enumerate(
        sorted(select_clusters(root, max_size), key=lambda c: min(c.points))
    ):
        labels.update(dict.fromkeys(cluster.points, topic))
    return labels


def hierarchy_rows(clusters):
    ordered = sorted(
        clusters, key=lambda cluster: (-len(cluster.points), min(cluster.points))
    )
    ids = {cluster: i for i, cluster in enumerate(ordered)}
    return [
        (
            ids[c],
            ids.get(c.parent),
            min(c.points),
            len(c.points),
            c.birth_weight,
            c.stability,
        )
        for c in ordered
    ]


def extract_terms(title, stop_words):
    return [
        term
        for term in re.findall(r"\w\w+", (title or "").lower())
        if term not in stop_words
    ]


def train_naive_bayes(examples):
    """Train on ``(terms, topic)`` pairs with add-one smoothing and return a prediction function."""
    doc_counts = Counter(topic for _, topic in examples)
    term_counts = Counter((topic, term) for words, topic in examples for term in words)
    totals = Counter(topic for words, topic in examples for _ in words)
    vocab = {term for _, term in term_counts}

    def joint_log_likelihood(words, topic):
        probs = (
            (term_counts[topic, term] + 1) / (totals[topic] + len(vocab))
            for term in words
            if term in vocab
        )
        return math.log(doc_counts[topic]) + sum(map(math.log, probs))

    return lambda words: max(
        doc_counts, key=lambda topic: joint_log_likelihood(words, topic)
    )


def archive_lines(content):
    codec = zstandard.ZstdDecompressor(max_window_size=2**31)
    lines = []
    for line in io.BytesIO(
        codec.stream_reader(content, read_across_frames=True).read()
    ):
        try:
            lines.append(line.removesuffix(b"\n").decode())
        except UnicodeDecodeError:
            lines.append(None)
    return lines


def parse_json_object(line):
    try:
        value = json.loads(line, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_json_number(value):
    try:
        return None if isinstance(value, bool) else float(value)
    except (TypeError, ValueError):
        return None


def classify_line(line, is_comment):
    """Classify a line as ``kept``, ``filtered`` or ``bad`` according to the quality filter."""
    record = parse_json_object(line) or {}
    text = record.get("body" if is_comment else "title")
    checks = [len(text) > 20 if isinstance(text, str) else None]
    if not is_comment:
        checks.append(record["media"] is None if "media" in record else None)
        for key, threshold in (("score", 20), ("num_comments", 10)):
            number = parse_json_number(record.get(key))
            checks.append(None if number is None else number > threshold)
    return next(
        ("bad" if passed is None else "filtered" for passed in checks if not passed),
        "kept",
    )


def parse_post(line):
    """Parse an accepted submission or comment line into its stored columns."""
    record = parse_json_object(line)
    record["title"] = record.get("body", record.get("title"))
    post = {
        key: record.get(key)
        for key in ("subreddit", "author", "title", "id", "parent_id")
    }
    post = {
        key: value if isinstance(value, str) else None for key, value in post.items()
    }
    for key, as_type in (
        ("score", int),
        ("created_utc", int),
        ("num_comments", int),
        ("upvote_ratio", float),
    ):
        number = parse_json_number(record.get(key))
        post[key] = None if number is None else as_type(number)
    return post
