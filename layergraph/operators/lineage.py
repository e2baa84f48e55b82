"""Layer lineage: validity, depth, ancestor closure and the tree layout used by history jobs.

A layer is valid when following ``parent_id`` reaches a base layer (no parent) through layers
that all have a commit row, without meeting a layer twice.  Lineages can be thousands of layers
deep, so ancestries are built by pointer doubling: after round ``k`` every layer knows the top
``2**k`` layers of its path and where the path continues, so ``ceil(log2(depth))`` self-joins
finish the job whatever the depth.  Each round is cut with a reliable checkpoint.

A path that meets a layer twice has run into a cycle; it stops growing at once and its layer
is reported as ``cycle``.  A path that ends at a parent without a commit row makes its layer
``missing_parent``.

The chain layout splits the layer forest into heavy paths (each layer continues the path of its
parent when it has the largest subtree among its siblings).  Any root-to-layer path then crosses
at most ``log2(#layers)`` paths, which is what makes :func:`nearest_ancestor` an as-of join over a
few windows instead of a join of every row with all of its ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layergraph.session import cut

BROADCAST_ROWS = 2_000_000
#: Layers are less deep than this.
MOST_DEPTH = 1 << 31


def broadcast_if_small(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` only when its row count (given, or counted) proves it small.

    Beyond the bound the join is left to the planner (sort-merge, or AQE's runtime choice).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def dedupe_commits(commits: DataFrame) -> DataFrame:
    """Commit rows that share a layer_id are copies of one row: keep one."""
    return commits.dropDuplicates(["layer_id"])


@dataclass
class Lineage:
    """Validated layers of a store.

    ``layers``     valid layers: layer_id, parent_id, store, graph, kind, committed_at, author,
                   stack (ancestor ids, base first, the layer last) and depth
    ``invalid``    rejected layers: layer_id, reason ('missing_parent' or 'cycle')
    ``closure``    layer_id, ancestor_id, ancestor_depth for every valid layer and ancestor
                   (the layer itself included, base at depth 1)
    """

    layers: DataFrame
    invalid: DataFrame
    closure: DataFrame
    n_layers: int

    def small_layers(self, *columns: str) -> DataFrame:
        """``layers`` projected to ``columns``, broadcast when the registry is small."""
        return broadcast_if_small(self.layers.select(*columns), self.n_layers)

    def stack(self, layer_id: str) -> list[tuple[str, int]]:
        """(ancestor_id, depth) of one layer, base first.  Bounded by the layer's depth."""
        row = self.layers.where(F.col("layer_id") == layer_id).select("stack").first()
        return [] if row is None else [(anc, i + 1) for i, anc in enumerate(row["stack"])]


def build_lineage(commits: DataFrame) -> Lineage:
    """Validate the layers of ``commits`` (raw commit rows, copies allowed).

    State per layer: ``path`` (the known top part of its ancestry, topmost first, ending with
    the layer), ``top_parent`` (parent of the topmost layer of the path) and ``jump`` (that
    parent when it has a commit row).  Each round prepends the path of the jump target, so the
    covered length doubles.  A path holding a layer twice has met a cycle: it stops growing.
    """
    base = cut(dedupe_commits(commits))
    edges = base.select("layer_id", "parent_id")
    known = edges.select(F.col("layer_id").alias("parent_id"), F.lit(True).alias("parent_known"))
    state = cut(
        edges.join(known, "parent_id", "left").select(
            "layer_id",
            F.array("layer_id").alias("path"),
            F.col("parent_id").alias("top_parent"),
            F.when(F.col("parent_known"), F.col("parent_id")).alias("jump"),
            F.lit(False).alias("looped"),
        )
    )
    n_layers = base.count()
    rounds = 0
    while True:
        active = state.where(F.col("jump").isNotNull() & ~F.col("looped"))
        if active.isEmpty():
            break
        rounds += 1
        if 2 ** (rounds - 1) > 2 * n_layers + 2:
            raise RuntimeError("lineage closure did not converge")
        lookup = state.select(
            F.col("layer_id").alias("jump"),
            F.col("path").alias("up_path"),
            F.col("top_parent").alias("up_top"),
            F.col("jump").alias("up_jump"),
            F.col("looped").alias("up_looped"),
        )
        grown = active.join(lookup, "jump").select(
            "layer_id",
            F.concat("up_path", "path").alias("path"),
            F.col("up_top").alias("top_parent"),
            F.col("up_jump").alias("jump"),
            F.col("up_looped").alias("up_looped"),
        )
        grown = grown.select(
            "layer_id", "path", "top_parent", "jump",
            (F.col("up_looped") | (F.size(F.array_distinct("path")) < F.size("path"))).alias("looped"),
        )
        done = state.where(F.col("jump").isNull() | F.col("looped"))
        state = cut(done.unionByName(grown))

    valid = state.where(~F.col("looped") & F.col("jump").isNull() & F.col("top_parent").isNull())
    invalid = cut(
        state.where(F.col("looped") | F.col("top_parent").isNotNull()).select(
            "layer_id", F.when(F.col("looped"), F.lit("cycle")).otherwise(F.lit("missing_parent")).alias("reason")
        )
    )
    layers = cut(
        base.join(valid.select("layer_id", F.col("path").alias("stack")), "layer_id").withColumn(
            "depth", F.size("stack").cast("long")
        )
    )
    closure = layers.select("layer_id", F.posexplode("stack").alias("pos", "ancestor_id")).select(
        "layer_id", "ancestor_id", (F.col("pos") + 1).cast("long").alias("ancestor_depth")
    )
    return Lineage(layers=layers, invalid=invalid, closure=closure, n_layers=layers.count())


@dataclass
class ChainLayout:
    """Heavy-path layout of the valid layer forest.

    ``layers``  layer_id, chain_id, depth
    ``probes``  layer_id, probe_chain, probe_pos: the parts of the layer's proper ancestry, each
                as a prefix (positions <= probe_pos) of one chain
    ``places``  the same with short numbers, one row per layer: layer_id, number, tree (number of the
                base), chain (number of the chain's first layer), depth, prefixes (chain, pos)
    """

    layers: DataFrame
    probes: DataFrame
    places: DataFrame
    n_layers: int

    def small_places(self, *columns: str) -> DataFrame:
        """``places`` projected to ``columns``, broadcast when there are few layers."""
        return broadcast_if_small(self.places.select(*columns), self.n_layers)


def chain_layout(lineage: Lineage) -> ChainLayout:
    closure = lineage.closure
    sizes = closure.groupBy(F.col("ancestor_id").alias("layer_id")).agg(F.count("*").alias("size"))
    nodes = lineage.layers.select("layer_id", "parent_id", "depth").join(sizes, "layer_id")
    # the child with the largest subtree continues its parent's chain (ties: smallest id)
    heavy = _heaviest_child(nodes)
    heads = nodes.join(heavy, "layer_id", "left_anti").select("layer_id", "parent_id", "depth")
    chain_of = (
        closure.join(heads.select(F.col("layer_id").alias("ancestor_id")), "ancestor_id")
        .groupBy("layer_id")
        .agg(F.max_by("ancestor_id", "ancestor_depth").alias("chain_id"))
    )
    placed = cut(nodes.select("layer_id", "depth").join(chain_of, "layer_id").withColumn("number", F.monotonically_increasing_id()))
    attach = heads.where(F.col("parent_id").isNotNull()).join(
        placed.select(F.col("layer_id").alias("parent_id"), F.col("chain_id").alias("probe_chain")),
        "parent_id",
    ).select(F.col("layer_id").alias("ancestor_id"), "probe_chain", (F.col("depth") - 1).alias("probe_pos"))
    probes = cut(
        closure.join(attach, "ancestor_id")
        .select("layer_id", "probe_chain", "probe_pos")
        .unionByName(
            placed.select(
                "layer_id", F.col("chain_id").alias("probe_chain"), (F.col("depth") - 1).alias("probe_pos")
            )
        )
    )
    number_of = lambda layer, name: placed.select(F.col("layer_id").alias(layer), F.col("number").alias(name))
    prefixes = (
        probes.join(number_of("probe_chain", "chain"), "probe_chain")
        .groupBy("layer_id")
        .agg(F.collect_list(F.struct("chain", F.col("probe_pos").alias("pos"))).alias("prefixes"))
    )
    places = cut(
        placed.join(number_of("chain_id", "chain"), "chain_id")
        .join(lineage.layers.select("layer_id", F.element_at("stack", 1).alias("base_id")), "layer_id")
        .join(number_of("base_id", "tree"), "base_id")
        .join(prefixes, "layer_id")
        .select("layer_id", "number", "tree", "chain", "depth", "prefixes")
    )
    return ChainLayout(layers=placed.drop("number"), probes=probes, places=places, n_layers=lineage.n_layers)


def _heaviest_child(nodes: DataFrame) -> DataFrame:
    w = Window.partitionBy("parent_id").orderBy(F.col("size").desc(), F.col("layer_id"))
    return (
        nodes.where(F.col("parent_id").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") == 1)
        .select("layer_id")
    )


def nearest_ancestor(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    layout: ChainLayout,
    radix: int,
    marks: DataFrame | None = None,
) -> DataFrame:
    """For each row (layer_id, *keys, value) find the same key at the nearest proper ancestor.

    ``rows`` must hold at most one row per (layer_id, *keys) and ``0 <= value < radix``.  With
    ``marks`` (of the same form), keys are looked for among those rows and ``rows`` needs no value.
    Returns layer_id, *keys, ``found_depth`` and ``found_value`` (both null when no proper ancestor
    has a row for the key).
    """
    if marks is None:
        asked = rows.select("layer_id", *keys, F.col(value).cast("long").alias("value"), F.lit(True).alias("asks"))
    else:
        asked = rows.select("layer_id", *keys, F.lit(None).cast("long").alias("value"), F.lit(True).alias("asks")).unionByName(
            marks.select("layer_id", *keys, F.col(value).cast("long").alias("value"), F.lit(False).alias("asks"))
        )
    return with_layer_ids(nearest_in_tree(by_tree(asked, keys, layout), keys, layout, radix), layout).select(
        "layer_id", *keys, "found_depth", "found_value"
    )


def by_tree(rows: DataFrame, keys: Sequence[str], layout: ChainLayout) -> DataFrame:
    """``rows`` with the layer's ``tree`` and ``number`` for its id, those of one tree and key together.

    Jobs that group by tree, key and anything else need no further shuffle.  A key that all layers use
    is still spread over the trees.
    """
    numbered = rows.join(layout.small_places("layer_id", "number", "tree"), "layer_id").drop("layer_id")
    return numbered.repartition("tree", *keys)


def with_layer_ids(rows: DataFrame, layout: ChainLayout) -> DataFrame:
    """``rows`` with layer_id for the layer's ``number``."""
    return rows.join(layout.small_places("number", "layer_id"), "number").drop("number", "tree")


def nearest_in_tree(
    rows: DataFrame, keys: Sequence[str], layout: ChainLayout, radix: int, carry: Sequence[str] = (), lowest: bool = False
) -> DataFrame:
    """The search of :func:`nearest_ancestor` on rows from :func:`by_tree`, where they lie.

    ``rows`` has tree, number, *keys, *carry, ``value`` (null: not to be found) and ``asks``.  A row is
    placed on its chain at its depth, and an asking row also sends one probe per chain of its ancestry
    (one per heavy path crossed, so at most log2 of the layer count).  A running max over (chain, key)
    ordered by position gives, at each probe, the deepest row of that chain prefix; the deepest hit over
    a row's probes is its nearest ancestor.  Nothing pairs a row with all rows of its key, and a row
    that is alone with its key in the tree is not looked for.  With ``lowest``, the ancestor nearest to the
    base is found instead.
    """
    keys, carry = list(keys), list(carry)
    alone = F.count("*").over(Window.partitionBy("tree", *keys)) == 1
    places = layout.small_places("number", "chain", "depth", "prefixes")
    placed = rows.withColumn("alone", alone).join(places, "number")
    none = F.expr("slice(prefixes, 1, 0)")
    own = F.when(F.col("alone") | F.col("value").isNull(), none).otherwise(F.array(F.struct("chain", F.col("depth").alias("pos"))))
    probes = F.when(~F.col("asks"), none).when(F.col("alone"), F.slice("prefixes", 1, 1)).otherwise(F.col("prefixes"))
    tagged = lambda spots, probe: F.transform(spots, lambda s: F.struct(s.chain.alias("at_chain"), s.pos.alias("pos"), F.lit(probe).alias("probe")))
    height = F.lit(MOST_DEPTH) - F.col("depth") if lowest else F.col("depth")
    code = F.when(~F.col("spot.probe"), height * F.lit(radix) + F.col("value"))
    along = Window.partitionBy("tree", *keys, "at_chain").orderBy("pos", "probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (
        placed.withColumn("spot", F.explode(F.concat(tagged(own, False), tagged(probes, True))))
        .select("tree", "number", *keys, *carry, code.alias("code"), "spot.*")
        .withColumn("hit", F.max("code").over(along))
        .where("probe")
        .groupBy("tree", "number", *keys)
        .agg(F.max("hit").alias("hit"), *[F.max(c).alias(c) for c in carry])
    )
    value = F.col("hit") % F.lit(radix)
    found = ((F.col("hit") - value) / F.lit(radix)).cast("long")
    return hits.select(
        "tree",
        "number",
        *keys,
        *carry,
        (F.lit(MOST_DEPTH) - found if lowest else found).alias("found_depth"),
        value.cast("long").alias("found_value"),
    )


def euler_intervals(lineage: Lineage) -> DataFrame:
    """Pre-order interval (tin, tout) of every valid layer.

    ``a`` is an ancestor of ``b`` or ``b`` itself iff ``tin(a) <= tin(b) <= tout(a)``.  Built
    from subtree sizes: a layer's position is the sum, over its ancestry, of the subtree sizes of
    the siblings ordered before each ancestor, plus its depth.
    """
    closure = lineage.closure
    sizes = closure.groupBy(F.col("ancestor_id").alias("layer_id")).agg(F.count("*").alias("size"))
    nodes = lineage.layers.select("layer_id", "parent_id").join(sizes, "layer_id")
    w = Window.partitionBy("parent_id").orderBy("layer_id").rowsBetween(Window.unboundedPreceding, -1)
    before = nodes.withColumn("left", F.coalesce(F.sum("size").over(w), F.lit(0)))
    tin = (
        closure.join(before.select(F.col("layer_id").alias("ancestor_id"), "left"), "ancestor_id")
        .groupBy("layer_id")
        .agg((F.sum("left") + F.max("ancestor_depth") - 1).alias("tin"))
    )
    return tin.join(sizes, "layer_id").select(
        "layer_id", F.col("tin").cast("long"), (F.col("tin") + F.col("size") - 1).cast("long").alias("tout")
    )


def sum_over_ancestry(values: DataFrame, columns: Sequence[str], layout: ChainLayout) -> DataFrame:
    """layer_id and, for every valid layer, the sums of ``columns`` over its ancestry and itself.

    ``values`` has at most one row per layer; layers without one count as 0.  Running sums along each
    chain are read where the layer's ancestry leaves the chain, so a layer meets a few chains and
    never all its ancestors.
    """
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in columns]
    own = cut(layout.layers.join(values, "layer_id", "left").select("layer_id", "chain_id", "depth", *filled), "own-values")
    along = Window.partitionBy("chain_id").orderBy("depth")
    prefixes = own.select(F.col("chain_id").alias("probe_chain"), F.col("depth").alias("probe_pos"), *(F.sum(c).over(along).alias(c) for c in columns))
    above = layout.probes.join(prefixes, ["probe_chain", "probe_pos"]).select("layer_id", *columns)
    return own.select("layer_id", *columns).unionByName(above).groupBy("layer_id").agg(*(F.sum(c).alias(c) for c in columns))
