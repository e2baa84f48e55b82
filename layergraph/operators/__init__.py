"""Operators over layer histories, written as DataFrame jobs."""
