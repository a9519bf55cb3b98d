"""Operators that prepare text for training language models.

Deduplication (exact, near and of passages), decontamination against benchmarks,
quality and toxicity scores, token counts, byte-pair encoding, chat formatting, web
archives, dataset manifests, packing into sequences and tries of conversations.  Each module is one operator on DataFrames; :mod:`tillflow.llm.queries`
applies them to the tables of a folder.
"""
