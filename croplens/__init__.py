"""croplens: crop-production analytics, table profiling and supervised learning on Spark.

Every operator is a function from DataFrame to DataFrame (or Column) built on the
DataFrame API and MLlib, so Catalyst plans, prunes and pushes down the whole job.

Layout:
    functions/  column expressions (efficiencies, tiers, month keys, split buckets)
    sources/    table loading, landing-file decoding and CSV sinks
    operators/  cleaning, reports, profiling, order statistics and learning
    plans/      whole jobs and the table-level entry points
    streaming/  incremental versions of the crop reports
"""

__version__ = "0.1.0"
