"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns
pass through unless documented otherwise, and output columns overwrite input columns of the same
name. Empty input produces empty output.
"""
