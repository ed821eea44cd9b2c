"""chatterlens: Spark-native analytics for streams of short social-media posts.

The package turns raw post records (as a message broker delivers them) into
hashtag sentiment series, keyword reports and LDA topic summaries, both as
batch jobs over tables and as Structured Streaming jobs.  Everything is a
``Column -> Column`` or ``DataFrame -> DataFrame`` function, so the pieces
compose and Catalyst plans the whole chain.

Layout:

* ``functions``  -- column expressions (text cleaning, tokens, stemming,
  lexicon scoring, keyword matching, result-id decoding).
* ``operators``  -- DataFrame transformations built from those expressions.
* ``sources``    -- readers and writers for the record topic and result stores.
* ``streaming``  -- the Structured Streaming applications.
* ``plans``      -- named end-to-end jobs that take a table folder.
"""

__version__ = "0.1.0"
