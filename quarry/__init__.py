"""Batch and streaming text, link-graph, tweet and clustering jobs on Spark.

The package is organised by role:

* ``quarry.sources``   readers that turn raw text records into typed tables
* ``quarry.functions`` reusable column expressions (tokenisers, number checks)
* ``quarry.operators`` DataFrame-to-DataFrame building blocks
* ``quarry.sinks``     writers for text outputs (TSV, tuple lines, adjacency, rank folders)
* ``quarry.plans``     complete jobs: each takes a session and a data folder
* ``quarry.streaming`` Structured Streaming jobs and their stored batches
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
