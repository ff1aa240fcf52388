"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
that works on whole texts, keeps every row accountable and spreads any hot
group over many tasks. `queries` applies them to a folder of tables.
"""
