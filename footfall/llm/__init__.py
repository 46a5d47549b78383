"""Text corpus preprocessing for language model training.

Documents are rows with `doc_id` and `text` columns. The operators clean, deduplicate, score,
tokenize, shard and archive them; `plans` runs each operator on a directory of tables. Nothing else
in the library depends on this package.
"""
