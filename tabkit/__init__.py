"""tabkit: a catalogue-to-classifier toolkit built on Spark DataFrames.

The package takes a wide, messy catalogue of transit candidates from raw files
to an evaluated binary classifier, and counts words in plain text files.

Layout:

- ``functions``: column expressions (word splitting, hash buckets, type names).
- ``sources``: readers and writers for text, CSV, raw CSV exports and models.
- ``operators``: composable ``DataFrame -> DataFrame`` steps: projections,
  cleaning, profiling, text counting, features, training, evaluation,
  revisions and validation rules.
- ``plans``: whole jobs over the catalogue tables, each a function of
  ``(spark, table_dir)`` returning a DataFrame.
- ``streaming``: the incremental versions of the counting, ingest and
  revision jobs on Structured Streaming.
"""

__version__ = "0.1.0"
