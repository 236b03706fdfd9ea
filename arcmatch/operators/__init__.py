"""General-purpose operators on point tables: DataFrames with ``lat`` and ``lon`` in degrees."""
