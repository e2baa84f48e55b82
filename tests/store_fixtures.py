"""Schemas and row builders for small hand-made stores."""

import datetime as dt

OPS_SCHEMA = (
    "op_id long, layer_id string, seq int, op string, subject string, predicate string, "
    "object_kind string, object string, op_ts timestamp, ingested_at timestamp"
)
COMMITS_SCHEMA = (
    "layer_id string, parent_id string, store string, graph string, kind string, "
    "committed_at timestamp, author string, message string"
)
EVENTS_SCHEMA = (
    "event_id long, store string, graph string, seq long, event string, layer_id string, "
    "expected_version long, event_ts timestamp"
)
T0 = dt.datetime(2024, 3, 1)


def ops_rows(layer_ops):
    """Operation rows from {layer: [(op, s, p, kind, o), ...]}; seq and op_id in list order."""
    rows, op_id = [], 0
    for layer, ops in layer_ops.items():
        for seq, (op, s, p, kind, o) in enumerate(ops, start=1):
            op_id += 1
            ts = T0 + dt.timedelta(minutes=op_id)
            rows.append((op_id, layer, seq, op, s, p, kind, o, ts, ts))
    return rows


def commit_rows(parents):
    """Commit rows from {layer: parent or None}, committed in dict order."""
    return [
        (layer, parent, "st", "g", "commit", T0 + dt.timedelta(hours=i), "tester", None)
        for i, (layer, parent) in enumerate(parents.items())
    ]


def triples(df, *cols):
    cols = cols or ("subject", "predicate", "object_kind", "object")
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
