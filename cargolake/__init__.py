"""cargolake: parcel-shipping analytics on Apache Spark.

The package turns parcel history, scanner feeds, CSV uploads and regional
fuel surcharges into reports, invoices and maintained tables.  Every job is a
DataFrame plan that Catalyst optimises; Python only wires plans together.

Layout
------
``sources``    readers and writers: Parquet tables, CSV files, JDBC, catalog.
``functions``  column-expression helpers (exact matching, CSV line parsing,
               seeded draws, name normalisation).
``operators``  DataFrame -> DataFrame transformations, one module per domain.
``plans``      end-to-end jobs that read a folder of tables and run operators.
``streaming``  Structured Streaming jobs over the scan feed and upload folder.
"""

__version__ = "0.1.0"
