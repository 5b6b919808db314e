"""Corpus preparation for language-model training: near copies, benchmark leaks, personal data,
licences, quality, toxicity, language, packing and token storage.

Each module holds one operator with a general interface and, at its end, the job that applies it
to a dataset folder, as ``(spark, base_dir) -> DataFrame``.
"""
