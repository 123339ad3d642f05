"""stockweave: market time-series analytics on Spark.

Daily bars, news sentiment and macro series are loaded from landed vendor
payloads, deduplicated into current tables, turned into technical indicators,
rule signals and model features, and used to train one direction classifier
per symbol. Every step is a DataFrame -> DataFrame function that handles any
number of symbols at once.

Sub-packages:

* ``sources``   -- table readers and payload decoders (JSON frames, sentiment, macro)
* ``functions`` -- Column helpers (calendar, safe casts, signal rules)
* ``operators`` -- DataFrame operators (current bars, indicators, features,
  quality reports, model fitting and evaluation)
* ``sinks``     -- table writers (append-if-absent, partition replace, JSON export)
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- incremental, restart-safe loaders built on Structured Streaming
"""

__version__ = "0.1.0"
