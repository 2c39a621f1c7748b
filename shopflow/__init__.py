"""shopflow: retail sales analytics on Spark DataFrames and Structured Streaming.

The package validates and enriches sales, aggregates revenue and units by location,
product, hour and payment method with one code path for tables and streams, labels
customer reviews by sentiment incrementally, and maintains a star schema with
surrogate keys, type 2 dimension history and constraint audits.

Layout:

* ``sources``   -- reading and writing tables and message topics.
* ``functions`` -- column expressions: strict parsing, JSON codecs, calendar parts, text scoring.
* ``operators`` -- DataFrame -> DataFrame building blocks (intake, sales, sentiment, warehouse).
* ``plans``     -- jobs and reports that read named tables from a folder and compose operators.
* ``streaming`` -- Structured Streaming jobs over the message topics.
"""

__version__ = "0.1.0"
