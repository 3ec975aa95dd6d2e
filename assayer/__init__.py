"""assayer: refine raw retail extracts into trustworthy analytical tables on Spark.

Layers: raw extracts (Bronze) are typed and checked into clean tables (Silver)
and rejected rows with reasons (quarantine), then modelled into a sales star
schema with daily and per-customer summaries (Gold), checked against the
serving schema and published.
"""

__version__ = "0.1.0"
