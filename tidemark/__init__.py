"""tidemark: predictive analytics on tables, built on Spark SQL and Spark ML.

The package is organised by what a job needs:

* ``sources``   read raw tables with explicit schemas, validate and clean them,
                and write results back out (tables, sorted text files, LIBSVM text).
* ``functions`` column expressions shared by the jobs (tokenising, date parsing,
                keyed hashing, vector building).
* ``operators`` DataFrame operators: splits, distributed ranking, binary curves,
                model fitting with fixed defaults, clustering, factorisation,
                spectral methods, itemset mining, keyed merges.
* ``plans``     end-to-end jobs, each a function of ``(spark, tables_dir)`` that
                reads the raw tables in ``tables_dir`` and returns a DataFrame.
* ``streaming`` Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
