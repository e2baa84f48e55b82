"""Column expressions shared by the jobs."""

from layergraph.functions.codes import code_is_add, code_op_id, op_code, stacked_op_code

__all__ = ["code_is_add", "code_op_id", "op_code", "stacked_op_code"]
