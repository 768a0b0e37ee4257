"""Brute-force reference implementations for testing jobs that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict

import numpy as np


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def deduplicate_lines(lines: list[dict]) -> list[dict]:
    return list(
        {(x["player_id"], x["season"], x["team_id"]): x for x in lines}.values()
    )


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sigma_clipped_stats(values, max_passes: int = 10) -> tuple:
    inliers, passes = np.array(values), 0
    while passes < max_passes:
        in_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        if in_bounds.all():
            break
        inliers, passes = inliers[in_bounds], passes + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        passes,
        float(inliers.mean()),
        float(inliers.std()),
    )


def compute_dominance_tiers(points: dict[str, tuple], num_tiers: int) -> dict[str, int]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    dominates = (matrix[:, None] >= matrix).all(axis=2) & (
        matrix[:, None] > matrix
    ).any(axis=2)
    remaining = np.ones(len(ids), dtype=bool)
    tier_by_id = {}
    for tier in range(1, num_tiers + 1):
        pareto_front = remaining & ~dominates[remaining].any(axis=0)
        tier_by_id |= dict.fromkeys(ids[pareto_front].tolist(), tier)
        remaining &= ~pareto_front
    return tier_by_id


def season_adjusted(lines: list[dict], iterations: int = 20) -> tuple[list, list]:
    valid_lines = [
        {**x, "rate": 36 * x["pts_per_g"] * x["g"] / x["mp"]}
        for x in deduplicate_lines(lines)
        if (x.get("g") or 0) > 0
        and (x.get("mp") or 0) > 0
        and is_finite(x.get("pts_per_g"))
    ]

    def weighted_mean(group, offset):
        return sum(x["mp"] * (x["rate"] - offset(x)) for x in group) / sum(
            x["mp"] for x in group
        )

    players = group_by(valid_lines, lambda x: x["player_id"])
    seasons = group_by(valid_lines, lambda x: x["season"])
    player_effects = {}
    season_effects = dict.fromkeys(seasons, 0.0)
    for _ in range(iterations):
        player_effects.update(
            {
                p: weighted_mean(g, lambda x: season_effects[x["season"]])
                for p, g in players.items()
            }
        )
        season_effects.update(
            {
                s: weighted_mean(g, lambda x: player_effects[x["player_id"]])
                for s, g in seasons.items()
            }
        )
    rates = [
        (p, sum(x["mp"] for x in g), weighted_mean(g, lambda _: 0), player_effects[p])
        for p, g in players.items()
    ]
    return rates, list(season_effects.items())


def teammate_rank(lines: list[dict], iterations: int = 20) -> list[tuple]:
    valid_lines = [
        x
        for x in deduplicate_lines(lines)
        if (x.get("mp") or 0) > 0 and is_finite(x.get("per"))
    ]
    edges = [
        (src["player_id"], dst["player_id"])
        for team in group_by(
            valid_lines, lambda x: (x["team_id"], x["season"])
        ).values()
        for src in team
        for dst in team
        if dst["per"] > src["per"]
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    players = {x["player_id"] for x in valid_lines}
    ratings = {player: 1 / len(players) for player in players}
    for _ in range(iterations):
        dangling_mass, inflow = (
            sum(ratings[p] for p in players if not out_degree[p]),
            Counter(),
        )
        for src, dst in edges:
            inflow[dst] += ratings[src] / out_degree[src]
        ratings = {
            p: (0.15 + 0.85 * dangling_mass) / len(players) + 0.85 * inflow[p]
            for p in players
        }
    return [(player, in_degree[player], ratings[player]) for player in players]


def normalize_vectors(rows: list[dict]) -> tuple[dict[str, int], np.ndarray]:
    """Return a row index by player id and the L2-normalized valid embeddings, sorted by id."""
    valid_rows = sorted(
        (row["player_id"], vector)
        for row in rows
        if (vector := row["embedding"]) and len(vector) == 64
        if all(map(is_finite, vector)) and any(vector)
    )
    matrix = np.array([vector for _, vector in valid_rows], dtype=np.float32).astype(
        float
    )
    matrix = matrix.reshape(len(valid_rows), 64)
    index_by_id = {player_id: i for i, (player_id, _) in enumerate(valid_rows)}
    return index_by_id, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    root = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in root:
                root[node] = start
                stack.extend(neighbours[node])
    return root


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )
