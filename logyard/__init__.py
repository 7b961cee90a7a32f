"""logyard: sales analytics for a timber yard, built on Spark DataFrames.

The package turns a yard's sales database (orders, order lines, products,
materials, buyers and yearly prices) into reports: the best-selling diameter
per log length, gap-filled weekly sales with week-over-week change, and
monthly revenue by client type, plus the data-quality, streaming and
incremental jobs around them.

Layout:

* ``sources``   - reading tables with declared schemas, JDBC, writing reports
* ``functions`` - column expressions (calendar buckets, labels, money)
* ``operators`` - reusable DataFrame operators (joins, windows, calendars, sketches)
* ``plans``     - the reports and jobs built from those operators
* ``streaming`` - Structured Streaming versions of the reports
"""

__version__ = "0.1.0"
