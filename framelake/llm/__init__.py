"""Operators that turn raw documents, web pages and conversations into training data.

Unless documented otherwise, operators treat null text as empty, process each text in full, and
return one output row per input row, including duplicates. Empty input produces empty output. Other
columns pass through, except that a result column overwrites an input column of the same name.
"""
