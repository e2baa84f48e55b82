"""Which layers to checkpoint so that reading any layer replays as little as possible.

Reading a layer replays the kept changes above the deepest checkpoint of its ancestry.  For every layer,
from the tips down, the least total replay of the layers above it is worked out for each place where the
nearest checkpoint below could be and each number of checkpoints still to give; the choice at the base
then settles all others.  That takes time in proportion to the layers times their depth, per tree.

Only layer rows with their number of changes are brought together, one tree in one task; the changes
themselves are counted beforehand by Spark.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layergraph.operators.lineage import Lineage


def _share(totals: list[np.ndarray], budget: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Least sum over children for every budget (rows) and place below (columns), and what each child gets.

    ``totals`` has one table per child.  The k-th result table says how many checkpoints the k-th child
    gets when it and those before it have so many together.
    """
    best, given = np.zeros((budget + 1, 1)), []
    for child in totals:
        options = np.full((budget + 1, budget + 1, child.shape[1]), np.inf)
        for own in range(budget + 1):
            options[own, own:] = best[: budget + 1 - own] + child[own]
        given.append(options.argmin(axis=0).astype(np.int16))
        best = options.min(axis=0)
    return best, given


def place_in_tree(parents: list[int], sizes: list[int], budget: int) -> tuple[list[int], int]:
    """The layers of one tree to checkpoint, at most ``budget``, and the sum of all replays.

    Layers are numbered so that parents (-1: the base) come first; ``sizes`` has their own changes.
    """
    n = len(parents)
    depth, replay = [0] * n, [np.zeros(0)] * n
    children: list[list[int]] = [[] for _ in range(n)]
    for v, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(v)
            depth[v] = depth[parent] + 1
        # What reading v replays if the nearest checkpoint is none (0) or its ancestor at depth i - 1 (i).
        above = np.append(replay[parent], 0.0) if parent >= 0 else np.zeros(1)
        replay[v] = above + sizes[v]
    totals: list[np.ndarray | None] = [None] * n
    plans: list[tuple | None] = [None] * n
    for v in reversed(range(n)):
        best, given = _share([totals[c] for c in children[v]], budget)
        for c in children[v]:
            totals[c] = None
        places = depth[v] + 1
        without = (best[:, :places] if best.shape[1] > 1 else best) + replay[v]
        chosen = np.full((budget + 1, 1), np.inf)
        chosen[1:, 0] = best[:-1, -1]
        plans[v] = (chosen < without, given)
        totals[v] = np.minimum(without, chosen)
    picked, todo = [], [(0, budget, 0)]
    while todo:
        v, left, place = todo.pop()
        take, given = plans[v]
        if take[left, place]:
            picked.append(v)
            left, place = left - 1, depth[v] + 1
        for c, counts in zip(reversed(children[v]), reversed(given)):
            own = int(counts[left, place])
            todo.append((c, own, place))
            left -= own
    return sorted(picked), int(totals[0][budget, 0])


def place_checkpoints(own_changes: DataFrame, lineage: Lineage, budget: int) -> DataFrame:
    """base_id, checkpoints, replay of every tree; ``own_changes`` has layer_id and changes."""

    def place(tree: pd.DataFrame) -> pd.DataFrame:
        tree = tree.sort_values(["depth", "layer_id"], ignore_index=True)
        number = {layer: i for i, layer in enumerate(tree["layer_id"])}
        parents = [-1 if i == 0 else number[p] for i, p in enumerate(tree["parent_id"])]
        picked, replay = place_in_tree(parents, tree["changes"].tolist(), budget)
        ids = [tree["layer_id"][i] for i in picked]
        return pd.DataFrame({"base_id": tree["base_id"][:1], "checkpoints": [ids], "replay": [replay]})

    layers = lineage.layers.select("layer_id", "parent_id", "depth", F.element_at("stack", 1).alias("base_id"))
    counted = layers.join(own_changes, "layer_id", "left").fillna({"changes": 0})
    return counted.groupBy("base_id").applyInPandas(place, "base_id string, checkpoints array<string>, replay long")
