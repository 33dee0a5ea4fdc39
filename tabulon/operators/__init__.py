"""DataFrame-in, DataFrame-out building blocks used by the jobs.

tables: projections, filters, missing values; aggregates: grouped and whole-table
statistics, profiles, correlations, dense ranks; windows and sorting: leaders,
top-k; joins; similarity: co-rating cosine sums with salted per-user joins;
quality: validation and latest row per key; features and models: pyspark.ml
preparation, fits and reports; factorisation: ALS with 64-bit ids; store:
versioned tables with a batch ledger.
"""
