"""Film catalogue KPIs on Spark.

From a catalogue of films with a decade, runtime, comma-joined genres, budget
and revenue, the package computes mean runtime by decade, the most mentioned
genres, the genre mix per decade, mean return on investment by genre and
runtime trends of the leading genres, plus the data-quality checks, CSV
ingestion, versioned outputs, streaming and incremental refreshes around them.
"""
