"""The jobs: the batch lake, the statistics shared with the stream, row-level
queries, reports, diagnostics, sink queries and data-quality checks. Each
query is a function of (spark, data folder) returning a DataFrame."""
