"""kith: friend-graph and business-review analytics on Spark DataFrames.

The package turns raw friend adjacency lines, member profiles, venue records
and landed review rows into typed tables, then answers questions over them:
mutual friends, top pairs, most-reviewed businesses, ratings within a place,
graph structure (triangles, components, PageRank, cores) and streaming
maintenance of review aggregates.

Layout:
  functions  column expressions (parsing, matching, formatting)
  sources    readers for tables and delimited text, and the TSV/CSV sinks
  operators  reusable DataFrame-to-DataFrame building blocks
  plans      one function per query, taking (spark, tables_folder)
  streaming  Structured Streaming jobs over arriving reviews and lines
  jobs       command-line programs with positional input/output paths
"""

__version__ = "0.1.0"
