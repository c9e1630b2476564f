"""Preparation of text and vector corpora for training language models, as Spark jobs."""
