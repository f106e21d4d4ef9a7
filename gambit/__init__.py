"""Batch and streaming operators for stores that run many Swiss-system tournaments.

Every table carries ``tournament_id``; player and match ids are serial numbers within a
tournament, so every join is keyed by the tournament as well.  Operators are plain
functions from DataFrames to DataFrames; ``gambit.plans`` composes them into jobs that
read a store snapshot and publish new ones.
"""

TOURNAMENT = "tournament_id"
