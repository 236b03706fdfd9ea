"""Built-in analyses of restaurants, hotels, towns and searches.

Each analysis is a function that takes ``(spark, data_dir)`` followed by its own parameters. They
are composed from the generic operators in `arcmatch.operators`, which work on any point tables.
"""
