"""Packed ordering codes.

"Latest operation wins" needs the arg-max of an operation under the order (depth, seq, op_id).
``max_by`` over a struct is planned as a sort-based aggregate; packing the order and the payload
into one DECIMAL(38,0) keeps the job on the hash aggregate with partial aggregation before the
shuffle.  Digit budget of a code, most significant first:

    depth (< 10**7) | seq + 2**31 (10 digits) | op_id + 2**63 (20 digits) | is_add (1 digit)

which is at most 38 digits.  The offsets make negative ``seq`` and ``op_id`` order correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D38 = "DECIMAL(38,0)"


def _dec(value: int) -> Column:
    return F.expr(f"CAST({value} AS {_D38})")


def op_code(seq: Column, op_id: Column, is_add: Column) -> Column:
    """Order of an operation inside its layer, with its effect in the last digit."""
    seq_part = (seq.cast("long") + F.lit(2**31)).cast(_D38)
    id_part = op_id.cast(_D38) + _dec(2**63)
    code = (seq_part * _dec(10**20) + id_part).cast(_D38) * _dec(10) + is_add.cast(_D38)
    return code.cast(_D38)


def stacked_op_code(depth: Column, seq: Column, op_id: Column, is_add: Column) -> Column:
    """Order of an operation along a layer stack: deeper layers win, then the in-layer order."""
    prefix = depth.cast(_D38) * _dec(10**31)
    return (prefix + op_code(seq, op_id, is_add)).cast(_D38)


def code_is_add(code: Column) -> Column:
    return (code % _dec(10)).cast("tinyint")


def code_op_id(code: Column) -> Column:
    """The op_id packed into a code (exact: only remainders and an exact division by ten)."""
    low = (code % _dec(10**21)).cast("DECIMAL(21,0)")
    shifted = ((low - (code % _dec(10)).cast("DECIMAL(21,0)")) / F.lit(10).cast("DECIMAL(2,0)")).cast(
        "DECIMAL(20,0)"
    )
    return (shifted - _dec(2**63)).cast("long")
