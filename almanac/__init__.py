"""almanac: Spark jobs for weather-station observations and labor-force series.

The package reads raw station feeds, fixed-width station lists, daily history
files and labor statistics, and turns them into typed tables and analyses that
run as ordinary Spark DataFrame plans:

- ``sources``: readers that turn raw lines into typed rows plus a quarantine.
- ``functions``: column expressions shared by the readers and analyses.
- ``operators``: reusable DataFrame -> DataFrame building blocks (pairing,
  ordered offsets, latest-per-key, substring joins, histograms, seasonal fits,
  clustering).
- ``plans``: the analyses themselves, each a function of input DataFrames, plus
  a job wrapper taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the ingest, upsert and
  summary jobs.
"""

__version__ = "0.1.0"
