"""Reference cells, examples and scores computed without Spark, to verify jobs that can't be expressed in SQL."""

from collections import Counter, defaultdict
from datetime import datetime
from functools import cache

import numpy as np

from flowcast.statements import with_views
from tests.comparison import records, run_sql


@cache
def view(name: str, data_dir: str) -> list[dict]:
    """Return the rows of an input table or SQL view."""
    return records(run_sql(with_views(f"SELECT * FROM {name}"), data_dir))


def group_rows(rows: list[dict], *keys: str) -> dict:
    """Group rows by a single key or a tuple of keys; a missing key maps to an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def between(examples: list[dict], start, end) -> list[dict]:
    """Filter examples to an inclusive range of label minutes."""
    return [example for example in examples if start <= example["label_minute"] <= end]


def examples_by_target(
    data_dir: str, start=datetime.min, end=datetime.max
) -> dict[str, list[dict]]:
    """Map every usable target to its examples, if any, in a range of label minutes."""
    examples = group_rows(between(view("examples", data_dir), start, end), "target_id")
    return {
        target["target_id"]: examples[target["target_id"]]
        for target in view("usable_targets", data_dir)
    }


def margins(weights: list[float], vectors: list[list[float]]) -> np.ndarray:
    """Compute the eleven class margins of each vector, summing one feature at a time."""
    class_weights = np.reshape([0.0] * 15 + weights, (11, 15))
    speeds = np.reshape(vectors, (-1, 15))
    return sum(np.outer(speeds[:, i], class_weights[:, i]) for i in range(15))


def forecast(weights: list[float], features: list[float]) -> int:
    """Predict the class with the highest margin, breaking ties by the lowest class."""
    return int(margins(weights, [features]).argmax())


def correct(weights: list[float], examples: list[dict]) -> int:
    """Count the examples that the weights classify correctly."""
    predictions = margins(
        weights, [example["features"] for example in examples]
    ).argmax(axis=1)
    return int(np.sum(predictions == [example["label"] for example in examples]))


def loss(weights: list[float], examples: list[dict]) -> float:
    """Compute the negative log-likelihood of the examples' labels."""
    scores = margins(weights, [example["features"] for example in examples])
    labels = [example["label"] for example in examples]
    return float(
        np.sum(
            np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(labels)), labels]
        )
    )


def label_counts(examples: list[dict]) -> Counter:
    """Count the examples per label."""
    return Counter(example["label"] for example in examples)


def majority_label_count(examples: list[dict]) -> int:
    """Count the examples that the majority-class baseline predicts correctly."""
    return max(label_counts(examples).values())


def unchanged(examples: list[dict]) -> int:
    """Count the examples whose class is unchanged from the previous minute."""
    return sum(example["guess"] == example["label"] for example in examples)


def find_components(edges: list[tuple]) -> set[frozenset]:
    """Find the connected components of a graph by breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components, unvisited = set(), set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        unvisited -= component
        components.add(frozenset(component))
    return components
