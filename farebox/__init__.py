"""farebox: booking, search, revenue and audit jobs for intercity coach
reservation data, written as Spark DataFrame and Structured Streaming jobs.

The package is organised by kind of work:

- ``sources``   typed table loading, request-log parsing, connectors and sinks
- ``functions`` reusable column expressions (formatting, validation, pricing)
- ``operators`` the jobs themselves: listings, reports, bookings, master data
                and data-quality audits
- ``plans``     plan-building helpers shared by the jobs (skew-safe prefix
                sums, dense id numbering, fixed-point settlement)
- ``streaming`` Structured Streaming versions of the booking and ledger jobs
- ``jobs``      one entry point per job taking ``(spark, snapshot_path)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
