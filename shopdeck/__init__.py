"""shopdeck: multi-marketplace seller analytics on Spark.

The package turns saved marketplace listing pages and API responses into
typed seller snapshot tables, keeps each seller's snapshot current without
touching other sellers, checks the data, conforms all channels into one
order-line table and reports revenue, orders, returns and product mix over
trailing periods. Every step is a DataFrame transformation, so the same code
runs for one seller or for every seller at once.

Layout:
    functions/  Column -> Column cleaning and typing expressions
    sources/    readers: stored tables, saved HTML pages, saved JSON responses
    operators/  DataFrame -> DataFrame steps (parsing, validation, analytics)
    plans/      end-to-end jobs that read tables and write snapshots/reports
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
