"""The whole history as integer triples, with a dictionary that every layer extends by its new terms.

A term is new in a layer if no layer below has added it.  New terms get the numbers after those of the
parent, so the ids of a layer hold in all its descendants, and a later layer never changes what is
written.  Only new terms are sorted and stored.

Changes lie in packs of neighbours that name each term once.  Terms travel alone to where their tree's
layers are searched, and come back to their pack as numbers, or from numbers as terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layergraph import TRIPLE
from layergraph.operators.dictionary import dense_ids
from layergraph.operators.lineage import ChainLayout, Lineage, broadcast_if_small, nearest_ancestor, nearest_in_tree, sum_over_ancestry
from layergraph.session import cut

TERM = ["term_kind", "term"]
PLACES = ["subject", "predicate", "object"]
#: A tree's layers with one term are fewer than this.
MOST_USES = 1 << 31


def used_terms(changes: DataFrame) -> DataFrame:
    """layer_id, term_kind, term, added: the distinct terms of each layer's changes, and whether it adds them."""
    is_add = F.col("is_add") == 1
    place = lambda kind, term: F.struct(kind.alias("term_kind"), F.col(term).alias("term"))
    terms = F.array(
        place(F.lit("node"), "subject"), place(F.lit("predicate"), "predicate"), place(F.col("object_kind"), "object")
    )
    found = changes.select("layer_id", is_add.alias("added"), F.explode(terms).alias("t")).select("layer_id", "t.*", "added")
    return found.groupBy("layer_id", *TERM).agg(F.max("added").alias("added"))


def new_terms(used: DataFrame, layout: ChainLayout, written: DataFrame | None = None) -> DataFrame:
    """layer_id, term_kind, term, id of the terms that each layer is the first of its ancestry to add.

    With ``written``, the new terms of layers numbered before, the other layers go on from there.
    """
    added = used.where("added").select("layer_id", *TERM, F.lit(0).cast("long").alias("seen"))
    if written is not None:
        added = added.join(written.select("layer_id").distinct(), "layer_id", "left_anti")
    marks = None if written is None else added.unionByName(written.select("layer_id", *TERM, F.lit(0).cast("long").alias("seen")))
    first = nearest_ancestor(added, TERM, "seen", layout, radix=1, marks=marks).where("found_depth IS NULL")
    return numbered(first.select("layer_id", *TERM), layout, written)


def numbered(first: DataFrame, layout: ChainLayout, written: DataFrame | None = None) -> DataFrame:
    """``first``, the new terms of each layer (layer_id, term_kind, term and any other columns), with their ``id``.

    Nodes and values share one range of ids and predicates have their own.  Within a layer, ids follow
    the kind (nodes first) and the term's bytes.
    """
    rank = F.when(F.col("term_kind") == "predicate", 2).when(F.col("term_kind") == "value", 1).otherwise(0)
    numbers = layout.small_places("layer_id", "number")
    in_order = [F.col("number"), F.col("rank"), F.col("term")]
    placed = dense_ids(first.join(numbers, "layer_id").drop("layer_id").withColumn("rank", rank), in_order, "place").join(numbers, "number")

    own = placed.groupBy("layer_id").agg(
        F.count_if(F.col("rank") < 2).alias("nodes"), F.count_if(F.col("rank") == 2).alias("predicates"),
        F.min(F.when(F.col("rank") < 2, F.col("place"))).alias("first_node"), F.min(F.when(F.col("rank") == 2, F.col("place"))).alias("first_predicate"),
    )
    sizes = own.select("layer_id", "nodes", "predicates")
    if written is not None:
        is_predicate = F.col("term_kind") == "predicate"
        sizes = sizes.unionByName(written.groupBy("layer_id").agg(F.count_if(~is_predicate).alias("nodes"), F.count_if(is_predicate).alias("predicates")))
    known = sum_over_ancestry(sizes, ["nodes", "predicates"], layout).toDF("layer_id", "all_nodes", "all_predicates")
    # A layer's first place of each range becomes the number after the last one below it.
    shifts = own.join(known, "layer_id").select(
        "layer_id",
        (F.col("all_nodes") - F.col("nodes") + 1 - F.col("first_node")).alias("node_shift"),
        (F.col("all_predicates") - F.col("predicates") + 1 - F.col("first_predicate")).alias("predicate_shift"),
    )
    shift = F.when(F.col("rank") == 2, F.col("predicate_shift")).otherwise(F.col("node_shift"))
    return placed.join(broadcast_if_small(cut(shifts, "shifts"), layout.n_layers), "layer_id").select(*first.columns, (F.col("place") + shift).alias("id"))


def packed(changes: DataFrame, layout: ChainLayout, keys: list[Column], key_type: str) -> DataFrame:
    """Changes in packs: arrays of their layers' numbers, signs and places in the arrays of the distinct keys of each layer.

    ``keys`` are what stands for subject, predicate and object.  Packs hold neighbours in the order of layers
    and subjects, so a large layer has many packs.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            layer, adds = batch.number.to_numpy(), batch.is_add.to_numpy()
            every = pd.concat([batch[p] for p in PLACES], ignore_index=True)
            used = pd.factorize(np.tile(layer, 3))[0] * np.int64(len(every)) + pd.factorize(every)[0]
            _, first, which = np.unique(used, return_index=True, return_inverse=True)
            added = np.bincount(which, np.tile(adds, 3)) > 0
            at = dict(zip(PLACES, ([x] for x in which.reshape(3, -1))))
            yield pd.DataFrame({"layers": [layer], "adds": [adds], **at, "of": [np.tile(layer, 3)[first]], "keys": [every.to_numpy()[first]], "added": [added]})

    rows = changes.join(layout.small_places("layer_id", "number"), "layer_id").select("number", "is_add", *(k.alias(p) for k, p in zip(keys, PLACES)))
    near = rows.repartitionByRange("number", PLACES[0]).sortWithinPartitions("number", PLACES[0])
    schema = f"layers array<long>, adds array<byte>, subject array<int>, predicate array<int>, object array<int>, of array<long>, keys array<{key_type}>, added array<boolean>"
    return cut(near.mapInPandas(run, schema).withColumn("pack", F.monotonically_increasing_id()), "packs")


def pack_keys(packs: DataFrame) -> DataFrame:
    """number, key, added and ``at``, the pack and place, of every key in a pack."""
    listed = packs.select("pack", F.posexplode(F.arrays_zip("of", "keys", "added")).alias("i", "k"))
    return listed.select(F.col("k.of").alias("number"), F.col("k.keys").alias("key"), F.col("k.added").alias("added"), F.struct("pack", "i").alias("at"))


def unpacked(packs: DataFrame, found: DataFrame, layout: ChainLayout) -> DataFrame:
    """layer_id, is_add and what ``found`` (at, value) has for subject, predicate and object of every packed change."""
    values = found.groupBy("at.pack").agg(F.sort_array(F.collect_list(F.struct("at.i", "value"))).alias("values"))
    rows = packs.select("pack", "layers", "adds", *PLACES).join(values, "pack")
    each = rows.select("values", F.explode(F.arrays_zip("layers", "adds", *PLACES)).alias("c"))
    return (
        each.select(F.col("c.layers").alias("number"), F.col("c.adds").alias("is_add"), *(F.get("values", F.col(f"c.{p}"))["value"].alias(p) for p in PLACES))
        .dropna()
        .join(layout.small_places("number", "layer_id"), "number")
        .drop("number")
    )


def with_origin(uses: DataFrame, layout: ChainLayout, carry: list[str]) -> DataFrame:
    """Every layer's use of a key with ``origin``, the same number for all that have it from the same layer.

    ``uses`` has number, key, ``gives`` (the layer may be an origin), ``at`` and the columns ``carry``.  The origin is
    the lowest giving layer of the ancestry, the layer itself included; ``is_origin`` marks its own row.
    ``spots`` lists the ``at`` of a layer's rows.
    """
    together = uses.join(layout.small_places("number", "tree"), "number").repartition("tree", "key")
    each = together.groupBy("tree", "number", "key").agg(
        F.max("gives").alias("gives"), F.collect_list("at").alias("spots"), *(F.max(c).alias(c) for c in carry)
    )
    turn = F.row_number().over(Window.partitionBy("tree", "key").orderBy("number")).cast("long")
    asked = each.withColumn("turn", turn).withColumn("value", F.when(F.col("gives"), F.col("turn"))).withColumn("asks", F.lit(True))
    near = nearest_in_tree(asked, ["key"], layout, MOST_USES, ["turn", "gives", "spots", *carry], lowest=True)
    return near.withColumn("is_origin", F.col("gives") & F.col("found_value").isNull()).withColumn("origin", F.coalesce("found_value", "turn"))


def encode_changes(changes: DataFrame, layout: ChainLayout) -> tuple[DataFrame, DataFrame]:
    """The new terms of every layer (as :func:`new_terms` gives them) and all changes as
    layer_id, is_add, subject_id, predicate_id, object_id."""
    keys = [F.concat(F.lit("n"), "subject"), F.concat(F.lit("p"), "predicate"), F.concat(F.substring("object_kind", 1, 1), "object")]
    packs = packed(changes, layout, keys, "string")
    uses = with_origin(pack_keys(packs).withColumnRenamed("added", "gives"), layout, []).withColumn("row", F.monotonically_increasing_id())
    # Rows of one origin share the least of their row numbers, which stands for the term from here on.
    ref = F.min("row").over(Window.partitionBy("tree", "key", "origin"))
    found = cut(uses.select(ref.alias("ref"), "number", F.when(F.col("is_origin"), F.col("key")).alias("key"), "spots"), "uses")
    first = found.where(F.col("key").isNotNull()).join(layout.small_places("number", "layer_id"), "number").select("layer_id", *_term("key"), "ref")
    terms = numbered(first, layout)
    ids = found.select("ref", F.explode("spots").alias("at")).join(terms.select("ref", F.col("id").alias("value")), "ref", "left")
    return terms.drop("ref"), unpacked(packs, ids.select("at", "value"), layout).select("layer_id", "is_add", *(F.col(p).alias(f"{p}_id") for p in PLACES))


def _term(key: str) -> list[Column]:
    """term_kind and term of a key that leads with the first letter of the kind."""
    kind = F.substring(key, 1, 1)
    return [F.when(kind == "n", "node").when(kind == "v", "value").otherwise("predicate").alias("term_kind"), F.expr(f"substring({key}, 2)").alias("term")]


def decode_changes(coded: DataFrame, new: DataFrame, lineage: Lineage, layout: ChainLayout) -> DataFrame:
    """The changes that integer triples stand for, from the stored new terms alone.

    An id means the term that the layer itself or one below gave it to.
    """
    keys = [F.col("subject_id") * 2, F.col("predicate_id") * 2 + 1, F.col("object_id") * 2]
    packs = packed(coded, layout, keys, "long")
    asked = pack_keys(packs).select("number", "key", F.lit(False).alias("gives"), "at", F.lit(None).cast("string").alias("text"))
    is_predicate = F.col("term_kind") == "predicate"
    given = new.join(layout.small_places("layer_id", "number"), "layer_id").select(
        "number", (F.col("id") * 2 + is_predicate.cast("long")).alias("key"), F.lit(True).alias("gives"),
        F.lit(None).cast(asked.schema["at"].dataType).alias("at"), F.concat(F.substring("term_kind", 1, 1), "term").alias("text"),
    )
    uses = with_origin(asked.unionByName(given), layout, ["text"])
    text = F.max(F.when(F.col("is_origin"), F.col("text"))).over(Window.partitionBy("tree", "key", "origin"))
    texts = uses.select(text.alias("value"), "spots").select(F.explode("spots").alias("at"), "value")
    kind, term = _term("object")
    return unpacked(packs, texts, layout).select(
        "layer_id", "is_add", F.expr("substring(subject, 2)").alias("subject"), F.expr("substring(predicate, 2)").alias("predicate"),
        kind.alias("object_kind"), term.alias("object"),
    )


def differences(changes: DataFrame, decoded: DataFrame) -> DataFrame:
    """Changes that only one side has, with ``side`` 1 or -1 times their number.

    Layers are compared by their number of changes and two sums of hashes; only those that differ are compared row by row.
    """
    sides = changes.withColumn("side", F.lit(1)).unionByName(decoded.withColumn("side", F.lit(-1)))
    row = ["layer_id", "is_add", *TRIPLE]
    total = lambda value: F.sum(value.cast("decimal(20,0)") * F.col("side"))
    sums = sides.groupBy("layer_id").agg(F.sum("side").alias("n"), total(F.xxhash64(*row)).alias("h"), total(F.xxhash64(F.lit(1), *row)).alias("g"))
    differing = cut(sums.where("n <> 0 OR h <> 0 OR g <> 0").select("layer_id"), "differing")
    compared = sides.limit(0) if differing.isEmpty() else sides.join(differing, "layer_id", "left_semi")
    return compared.groupBy(*row).agg(F.sum("side").alias("side")).where("side <> 0")
