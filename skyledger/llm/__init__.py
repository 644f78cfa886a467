"""Operators that turn raw text collections into language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames; :mod:`skyledger.llm.jobs`
applies them to the tables of a folder. Nothing outside this package imports it.
"""
