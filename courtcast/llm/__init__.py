"""Operators that prepare text corpora for language model training.

Unless documented otherwise, documents have the columns `doc_id` and `text`, null text is treated
as empty, and an empty input produces an empty result. Columns added by an operator overwrite input
columns of the same name, and all other columns pass through unchanged.
"""
