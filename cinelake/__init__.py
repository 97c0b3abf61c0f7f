"""cinelake: a Spark-native movie-catalogue ELT.

Reads landed title-dump lines and paged release-feed pages, cleans and
validates them, folds them into keyed ``titles`` and ``releases`` tables,
joins them into a staging view, builds popularity / vote / volume marts,
gates them with data-quality checks and keeps type-2 change histories.

Every step is a DataFrame function; I/O happens only at the edges
(``cinelake.sources`` and the writers in ``cinelake.plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
