"""adlens: Spark jobs over mobile-advertising logs.

The package turns raw ad-log lines into a typed table, reports the ad
funnel by region, carrier, network, device, operating system, channel and
app, builds weighted tag profiles for users, links device identifiers into
identities, enriches events with geohash business districts and
summarises login and payment logs.

Layout:

- ``sources``: readers for the log, dictionary and JSON inputs, and the sinks
  that write reports, lookups and the daily profile store.
- ``functions``: Column-expression builders (blank tests, lenient number
  parsing, funnel measures, user IDs, tag generators, geohash).
- ``operators``: DataFrame-to-DataFrame operators built from those
  expressions (funnel reports, lookups, tags and profiles, connected
  components, identity, geography, logins, sketches).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)`` that
  reads the tables it needs from a folder of Parquet tables.
- ``streaming``: Structured Streaming versions of the running reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
