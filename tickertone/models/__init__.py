"""Models that run in Python workers: per-symbol learners and batch text models."""
