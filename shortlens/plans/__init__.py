"""Composed jobs: the collect, score, clean and model chain, statistics and
models on the model table, and reporting views."""
