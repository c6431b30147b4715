"""Short-term rental market analytics on Spark.

The package turns quarterly listing snapshots, calendar day counts and
neighbourhood boundaries into a bronze/silver/gold set of tables, and serves
listing searches, neighbourhood price statistics, a price map and host
earnings estimates from them.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and distributes
the work.

Sub-packages:

* ``sources``   reading and writing tables, declared schemas, work folders
* ``functions`` column expressions (parsing, text rules, bands, projections)
* ``operators`` table-level operators (cleaning, star schema, marts, search,
  statistics, geometry, models)
* ``plans``     end-to-end builds and one callable per named query
* ``streaming`` the search-request stream
"""

__version__ = "0.1.0"
