"""Reusable DataFrame operators.

Every operator takes DataFrames and returns a DataFrame (or a small fitted
model description) without collecting person-level rows.
"""
