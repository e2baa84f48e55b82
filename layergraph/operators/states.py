"""Which layers show the same triples, whatever history led to them.

Every triple has two 64-bit hashes.  A layer's digest is the sum of the hashes of its visible triples,
which is the sum, over its ancestry, of added minus removed hashes: no state is built to get it.  Layers
with equal digests are candidates, and candidates are compared triple by triple, reading only the layers
in which their ancestries differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.algebra import net_along
from layergraph.operators.lineage import ChainLayout, Lineage, sum_over_ancestry
from layergraph.session import cut


def triple_hashes() -> list[Column]:
    """Two hashes of a triple from different starts."""
    return [F.xxhash64(F.lit(start), *TRIPLE) for start in ("state", "other")]


def state_digests(
    changes: DataFrame, layout: ChainLayout, hashes: Callable[[], list[Column]] = triple_hashes
) -> DataFrame:
    """layer_id, triples and digest of every valid layer."""
    sign = F.when(F.col("is_add") == 1, 1).otherwise(-1)
    parts = {f"part_{i}": h.cast("decimal(38,0)") for i, h in enumerate(hashes())}
    own = changes.groupBy("layer_id").agg(
        F.sum(sign).alias("triples"),
        *(F.sum(sign * part).cast("decimal(38,0)").alias(name) for name, part in parts.items()),
    )
    summed = sum_over_ancestry(own, ["triples", *parts], layout)
    return summed.select("layer_id", "triples", F.array(*(F.col(p).cast("decimal(38,0)") for p in parts)).alias("digest"))


def _differing(members: DataFrame, changes: DataFrame, lineage: Lineage) -> DataFrame:
    """The members (layer_id, first) whose visible triples are not those of the layer ``first``."""
    ends = members.select("layer_id", F.col("layer_id").alias("end"), F.lit(1).alias("weight")).unionByName(
        members.select("layer_id", F.col("first").alias("end"), F.lit(-1).alias("weight"))
    )
    stacks = lineage.closure.select(F.col("layer_id").alias("end"), "ancestor_id")
    paths = ends.join(stacks, "end").groupBy(F.col("layer_id").alias("member"), F.col("ancestor_id").alias("layer_id")).agg(
        F.sum("weight").alias("weight")
    )
    return net_along(changes, paths.where("weight <> 0"), ["member"]).select(F.col("member").alias("layer_id")).distinct()


def equal_states(
    changes: DataFrame, lineage: Lineage, layout: ChainLayout, hashes: Callable[[], list[Column]] = triple_hashes
) -> DataFrame:
    """layer_id, same_as, layers, triples of every valid layer.

    ``same_as`` is the first layer by code point that shows the same triples and ``layers`` their
    number.  A layer without kept changes shows what its parent does, so only layers that changed
    something are compared.  Where digests agree but triples do not, the rest is compared again among
    itself, so equality never rests on hashes.
    """
    digests = cut(state_digests(changes, layout, hashes), "state-digests")
    changed = changes.select("layer_id").distinct().withColumn("changed", F.lit(True))
    makers = lineage.layers.select("layer_id", "parent_id", "depth").join(changed, "layer_id", "left").where("changed OR parent_id IS NULL")
    made_by = last_on_path(makers.select("layer_id", "depth"), lineage, layout)

    pending, classes = makers.select("layer_id").join(digests, "layer_id"), None
    while True:
        group = Window.partitionBy("triples", "digest")
        ranked = cut(pending.withColumn("first", F.min("layer_id").over(group)), "candidates")
        unequal = cut(
            _differing(ranked.where("layer_id <> first AND triples > 0").select("layer_id", "first"), changes, lineage), "unequal"
        )
        settled = ranked.join(unequal, "layer_id", "left_anti").select("layer_id", F.col("first").alias("class"))
        classes = settled if classes is None else classes.unionByName(settled)
        if unequal.isEmpty():
            break
        pending = pending.join(unequal, "layer_id", "left_semi")
    placed = made_by.join(classes.withColumnRenamed("layer_id", "maker"), "maker").join(digests.select("layer_id", "triples"), "layer_id")
    placed = cut(placed.select("layer_id", "class", "triples"), "state-classes")
    sizes = placed.groupBy("class").agg(F.min("layer_id").alias("same_as"), F.count("*").alias("layers"))
    return placed.join(sizes, "class").select("layer_id", "same_as", "layers", F.col("triples").cast("long"))


def last_on_path(makers: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """layer_id, maker: the deepest of ``makers`` (layer_id, depth) in each layer's ancestry, itself included."""
    marked = layout.layers.join(makers.select("layer_id", F.col("depth").alias("made")), "layer_id", "left")
    along = Window.partitionBy("chain_id").orderBy("depth")
    latest = cut(marked.select("layer_id", "chain_id", "depth", F.max("made").over(along).alias("made")), "latest")
    prefixes = latest.select(F.col("chain_id").alias("probe_chain"), F.col("depth").alias("probe_pos"), "made")
    above = layout.probes.join(prefixes, ["probe_chain", "probe_pos"]).select("layer_id", "made")
    deepest = latest.select("layer_id", "made").unionByName(above).groupBy("layer_id").agg(F.max("made").alias("made"))
    return deepest.join(lineage.layers.select("layer_id", "stack"), "layer_id").select(
        "layer_id", F.element_at("stack", F.col("made").cast("int")).alias("maker")
    )
