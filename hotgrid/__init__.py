"""hotgrid: space-time hot-spot detection on Spark.

Bins timestamped positions into a longitude x latitude x time grid, scores
each cell next to activity with a Getis-Ord-style z-score over its 26
neighbours and publishes the top-ranked cells, with the statistics,
data-quality and map tables around that job. See ``hotgrid.plans`` for the
ready-made queries and jobs and ``hotgrid.streaming`` for the incremental
and streaming variants.
"""

__version__ = "0.1.0"
