"""spendcast: campaign revenue and ROAS forecasting on Spark.

Reads daily ad-platform exports, works out what their columns mean, cleans
them into one daily fact table, fits a trend + weekday + residual model to
every channel, channel-and-type and campaign series at once, and forecasts
P10/P50/P90 revenue and ROAS over 30, 60 or 90 days.

Layout:
    sources/    reading exports, file routing, column profiles, role detection
    functions/  rule tables and reusable column expressions
    operators/  DataFrame -> DataFrame steps (cleaning, aggregates, features,
                fitting, forecasting, labels, tree cross-check)
    sinks/      model store, prediction CSV, JSON report
    plans/      end-to-end jobs taking (spark, export_dir)
    streaming/  Structured Streaming maintenance of the fact table
"""

__version__ = "0.1.0"
