"""stayscope: review analytics for places to stay, built on Spark DataFrames.

The package ingests hotel and review spreadsheets, scores review sentiment in
Vietnamese and English, infers traveller origin from review language, finds
hotel photos from stored search responses, keeps per-hotel metrics current by
merges and publishes a dashboard table that fills gaps from city averages.

Layout:

* ``functions`` - Column-level helpers (parsing, text normalisation, labels).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - table loading, workbook reading and table writing.
* ``plans``     - named queries and end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs over the review change feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
