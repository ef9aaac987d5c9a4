"""Operators for building language-model training corpora at cluster scale.

Each module holds one operator with its own interface over any DataFrame;
``queries`` applies them to a folder of corpus tables. Text work runs in Arrow
batches inside Spark tasks; grouping, joining and ranking are Spark's own.
"""
