"""inkwell: engagement analytics for a blogging service, built on Spark DataFrames.

The package turns the raw exports of a blogging service (accounts, posts,
likes, threaded comments, client events, cache-command logs, change and
removal requests, and the document store's post dump) into feeds, reports,
validated tables, nested documents and keyed snapshots.

Layout:

* ``sources``   explicit schemas, readers and writers for every table;
* ``functions`` column expressions and skew-safe ranking helpers shared by all jobs;
* ``operators`` DataFrame-to-DataFrame transformations, one per query or job;
* ``plans``     end-to-end jobs taking ``(spark, data_dir)``: they read the
  tables, run the operators and write any outputs;
* ``streaming`` Structured Streaming versions of the keyed-state jobs.
"""

__all__ = ["session"]
