"""tiffin: customer and loyalty-programme analytics for a food-ordering app, on Spark.

The library answers customer-behaviour questions (spend, visits, first and favourite
dishes, best sellers, behaviour around joining the gold tier, loyalty points and
cashback, rankings) plus the data-quality, ingestion, streaming, cohort and modelling
jobs a data team runs around them.

Layout:

* ``sources``   - declared schemas, table readers, the typed catalog load, batch ingestion.
* ``functions`` - column expressions: strict date parsing, exact point arithmetic, text.
* ``operators`` - reusable DataFrame operators: priced purchases, membership matching,
                  skew-safe "earliest day" selection and ranking, top-k.
* ``plans``     - the analyses, each a lazy function from DataFrames to a DataFrame.
* ``streaming`` - the Structured Streaming versions of ingestion and running totals.
* ``jobs``      - one ``(spark, base_dir)`` entry point per analysis.

Every analysis only builds a logical plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
