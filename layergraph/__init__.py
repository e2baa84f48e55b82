"""layergraph: versioned subject-predicate-object graphs as Spark jobs.

A store is a history of immutable layers.  Every layer has at most one parent and carries its
own additions and removals of triples.  The modules below turn the raw tables of such a store
into answers about any version, using DataFrame operations that Catalyst can plan:

* :mod:`layergraph.sources`    reading the raw tables and CSV files that are landed for import
* :mod:`layergraph.functions`  column expressions (packed ordering codes, literal quoting, ...)
* :mod:`layergraph.operators`  lineage, commits, snapshots, algebra, patterns, dictionaries, heads
* :mod:`layergraph.plans`      ready-made jobs over a folder of tables, one function per job
* :mod:`layergraph.streaming`  the incremental forms of commit and head tracking
"""

TRIPLE = ["subject", "predicate", "object_kind", "object"]

__all__ = ["TRIPLE"]
