"""Ready-to-run jobs: each takes ``(spark, folder)``, reads the source tables
of that folder, runs one plan with its default parameters and returns the
result DataFrame. Jobs that persist tables write below
``spark.checkpoint.dir`` in a fresh folder per run."""
