"""tidewell: wellness analytics on Spark.

Loads landed wearable, weather and code-hosting feeds into typed tables, builds
per-subject daily and weekly wellness marts, shapes report series, runs
declarative data-quality checks, and ingests heart-rate messages with
Structured Streaming.

Layout:
    sources/    reading tables and landed API responses, typed empty feeds, archives
    functions/  column expressions (lenient casts, unit conversions, JSON checks)
    operators/  DataFrame -> DataFrame transformations (staging, marts, reports,
                quality checks, analytics, event-log summaries)
    streaming/  Structured Streaming jobs over the heart-rate topic and event log
    plans/      runnable jobs taking (spark, data_dir) that read tables, call
                operators and, where the job has side effects, write results
"""

__version__ = "0.1.0"
