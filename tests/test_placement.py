"""The chosen checkpoints are as good as the best found by trying all choices."""

import os
import random
import tempfile
from itertools import combinations

from store_fixtures import triples

from layergraph.operators.checkpoints import checkpointed_layers, read_checkpoint, read_from_checkpoints, write_checkpoints
from layergraph.operators.placement import place_in_tree
from layergraph.operators.publish import LAYER_BUCKETS
from layergraph.plans import upkeep
from layergraph.plans.context import StoreJob


def total(parents, sizes, chosen):
    """Replay of every layer, summed, by walking down from each."""
    cost = 0
    for v in range(len(parents)):
        while v >= 0 and v not in chosen:
            cost, v = cost + sizes[v], parents[v]
    return cost


def test_no_choice_is_better_on_small_trees():
    rng = random.Random(2)
    for _ in range(150):
        n, budget = rng.randint(1, 9), rng.randint(0, 4)
        parents = [-1] + [rng.randrange(max(0, i - rng.choice([1, 9])), i) for i in range(1, n)]
        sizes = [rng.choice([0, 1, 5, 40]) for _ in range(n)]
        picked, replay = place_in_tree(parents, sizes, budget)
        assert len(picked) <= budget and total(parents, sizes, picked) == replay
        assert replay == min(total(parents, sizes, c) for k in range(budget + 1) for c in combinations(range(n), k))


def test_written_checkpoints_are_used(spark, data_dir):
    root, folder = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="placed-", dir="/tmp")
    placed, job = upkeep.place_checkpoints(spark, root, 2, folder).collect(), StoreJob(spark, root)
    stack = job.stack(job.target)
    chosen = {layer for tree in placed for layer in tree.checkpoints}
    assert checkpointed_layers(spark, folder, sorted(chosen)) == chosen
    assert chosen & {layer for layer, _ in stack}
    assert triples(read_from_checkpoints(spark, job.ops(), stack, folder)) == triples(job.snapshot(job.target))


def test_many_checkpoints_share_folders_and_the_last_state_counts(spark):
    folder = tempfile.mkdtemp(prefix="placed-", dir="/tmp") + "/states"
    layers = spark.range(300).selectExpr("concat('layer-', id) AS layer_id")
    for word in ("old", "new"):
        states = layers.selectExpr("layer_id", "layer_id AS subject", "'p' AS predicate", "'value' AS object_kind", f"'{word}' AS object")
        write_checkpoints(states, layers, folder)
    assert len([name for name in os.listdir(folder) if "=" in name]) <= LAYER_BUCKETS
    assert triples(read_checkpoint(spark, folder, "layer-7")) == [("layer-7", "p", "value", "new")]
