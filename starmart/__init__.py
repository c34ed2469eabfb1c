"""starmart: a Spark-native dimensional warehouse for property sales and rentals.

The package reads the operational tables of a property agency (addresses, agents,
listings, visits, maintenance, sales, leases, commissions ...), cleans and fills
them, builds a star schema (five dimensions and a transaction fact), a wide fact
snapshot, and the business reports, quality checks, streaming views and models that
run over it.  Every step is a lazy DataFrame plan; nothing passes through the
Spark driver except model parameters and small summaries.

Layout:
    functions/  column expressions (date and number parsing, calendar parts, bands)
    sources/    table specs, readers and writers (Parquet, CSV, JSON, JDBC)
    operators/  reusable DataFrame -> DataFrame operators (cleaning, ordering,
                imputation, quality, quantiles, models)
    plans/      the warehouse model: dimensions, fact, snapshot, reports, pipelines
    streaming/  Structured Streaming jobs over the sale, lease and visit feeds
"""

__version__ = "0.1.0"
