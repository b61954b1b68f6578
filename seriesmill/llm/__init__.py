"""Operators that prepare text for training language models: scan, filter, deduplicate, format, tokenise and pack.

Operators read only their documented columns, so extra columns never cause name collisions. Unless documented
otherwise, null text is treated as empty, rows with a null id are dropped, texts are not truncated, and empty input
produces an empty result.
"""
