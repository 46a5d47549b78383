"""Predefined queries over a dataset folder. Each takes (spark, data_dir) and returns a DataFrame.

The input dataset is never modified. Plans that ingest or maintain tables write to new tables in
the shared scratch folder and return the results read back from them.
"""
