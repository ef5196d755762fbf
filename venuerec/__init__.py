"""venuerec: local-business recommendations and review analysis on Apache Spark.

Subpackages:

* ``sources``: input tables, schemas, JSON-lines and CSV readers and writers;
* ``functions``: column expressions for review text and typed JSON fields;
* ``operators``: DataFrame-to-DataFrame operators (curation, collaborative
  filtering, lexicon and aspect sentiment, search, serving, reports, feeds);
* ``plans``: file-to-file jobs and every named query over a data folder;
* ``streaming``: checkpointed Structured Streaming jobs.
"""
