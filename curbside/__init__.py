"""curbside: parking-occupancy analytics on Spark.

The package lands a parking-sensor feed and a meter inventory, folds the feed
into an insert-only occupancy history, joins meter locations onto it, and
answers street, radius and nearest-spot searches plus occupancy analytics --
all as DataFrame / Spark SQL plans that Catalyst optimises and executors run.

Layout:
  functions/  column expressions (time parsing, geodesy, text matching)
  sources/    readers and writers (project tables, raw JSON, landing zone,
              published versions, storage helpers)
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      the query plans, parameterised, DataFrame in / DataFrame out
  streaming/  Structured Streaming jobs
  jobs/       ready-to-run jobs of (spark, folder) over a folder of tables
"""

__version__ = "0.1.0"
