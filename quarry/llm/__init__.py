"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``quarry.llm.queries`` applies them
to whole tables. Text work inside tasks is vectorised numpy over Arrow batches.
"""
