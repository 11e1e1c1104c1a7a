"""velostar: a Spark-native build of a bike-share analytics warehouse.

Raw bike-share tables (rides, payments, users, memberships, stations, dates,
weather, bikes) are cleaned into a silver layer of staging tables and a gold
layer star schema of dimensions, facts and a type-2 member history.  The
package also carries incremental loads, keyed merges, data-quality suites,
streaming jobs and the analytical reports built on the star schema.

Layout:
  functions/  column expressions that clean and type raw text
  sources/    reading raw tables, landing files, committed table storage
  operators/  reusable DataFrame operators (lookups, marks, SCD2, checks, graphs)
  plans/      pure DataFrame-to-DataFrame models: staging, marts, reports
  streaming/  Structured Streaming jobs over arriving rides and payments
  jobs/       runnable jobs taking (spark, raw_dir) and returning a DataFrame
"""

__version__ = "0.1.0"
