"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``lakeward.llm.jobs`` applies them to the corpus tables and reduces their
results to per-document figures and digests.
"""
