"""moodscope: public-opinion monitoring for microblog topics on Apache Spark.

Raw crawler output (search pages, comment pages, wire messages) becomes
deduplicated post, comment and profile tables; a TF-IDF + Naive Bayes model
scores comment polarity; dashboards read hourly polarity trends, word clouds,
audience mix, follower rankings, alerts and ranked full-text search.

Sub-packages:

* ``sources``   -- table readers, wire/JSON decoding, corpus and lexicon loading
* ``functions`` -- column-level expressions (cleaning, markup, time, segmentation)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end batch jobs over a folder of input tables
* ``streaming`` -- Structured Streaming jobs sharing the batch operators
"""

__all__ = ["session"]
