"""Operators that prepare text for language-model training, as Spark jobs."""
