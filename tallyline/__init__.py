"""tallyline: regional economic indicators as Spark jobs.

Raw statistical releases, open-data feed pages, workbook cells and
cross-tab files go in; typed series, rolling totals and means,
year-on-year growth, rest-of-country residuals and year overlays come
out, ready to publish to dashboard slots.

Subpackages:

* ``functions``  Column expressions: period and date parsing, numbers, display formats.
* ``operators``  DataFrame -> DataFrame series operators (windows, reshaping, alignment).
* ``sources``    Readers that turn landed tables into typed frames.
* ``sinks``      Publishing result tables to dashboard slots.
* ``plans``      Indicator jobs composed from the above, one function per job.
* ``streaming``  Incremental versions of the ingest and current-value jobs.
"""

__version__ = "0.1.0"
