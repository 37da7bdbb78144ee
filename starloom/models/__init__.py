"""Models trained on warehouse data.

Each predictive job trains only on data before its cut-off, writes its predictions to gold, and
records its holdout metrics alongside those of a naive baseline in ``audit.model_quality``.
"""
