"""Small random tree ensembles and a pure-Python reference scorer."""

import random
from collections.abc import Mapping, Sequence
from itertools import count

from abasto.operators.features import NUMERIC_FEATURES

INDICATOR_FEATURES = (
    "product_SAL",
    "weekday_Lunes",
    "weekday_Jueves",
    "season_otoño",
    "unheard of",
)


def generate_random_trees(
    seed: int, features: Sequence[str] = (*NUMERIC_FEATURES, *INDICATOR_FEATURES)
) -> list:
    """Return (tree_id, nodes) rows with varying depths, non-contiguous IDs and unsorted nodes."""
    rng = random.Random(seed)
    node_ids = count(3, 3)

    def build_subtree(node_id: int, depth: int) -> list[dict]:
        if not depth or rng.random() < 0.15:
            return [{"node_id": node_id, "leaf_value": rng.uniform(-1.5, 2)}]
        feature = rng.choice(features)
        yes_id = next(node_ids)
        no_id = next(node_ids)
        threshold = rng.choice([0, 2, rng.uniform(0, 6)])
        split = {
            "node_id": node_id,
            "feature": feature,
            "threshold": 0.5 if feature in INDICATOR_FEATURES else threshold,
            "yes_node": yes_id,
            "no_node": no_id,
            "missing_node": rng.choice([yes_id, no_id]),
        }
        return [
            *build_subtree(no_id, depth - 1),
            split,
            *build_subtree(yes_id, depth - 1),
        ]

    return [(tree_id, build_subtree(0, tree_id % 7)) for tree_id in range(0, 40, 2)]


def score_row(trees: list, feature_values: Mapping[str, float | None]) -> float:
    """Return the model's score for one row. Omitted features default to 0."""
    score = 0.0
    for _, nodes in trees:
        nodes_by_id = {node["node_id"]: node for node in nodes}
        node = nodes_by_id[0]
        while node.get("feature"):
            value = feature_values.get(node["feature"], 0)
            branch = (
                "missing"
                if value is None
                else "yes" if value < node["threshold"] else "no"
            )
            node = nodes_by_id[node[f"{branch}_node"]]
        score += node["leaf_value"]
    return score
