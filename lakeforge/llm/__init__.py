"""Preparing text and vectors for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out) and a function of ``(spark, tables_dir)`` that
applies it to the ``documents``, ``labels`` or ``embeddings`` table of a folder:

* ``mixing``: mix sources to target weights;            * ``packing``: fill training windows with little padding;
* ``toxicity``: score texts by their worst sentences;   * ``selection``: draw the texts most like a target corpus;
* ``near_dedup``, ``line_dedup``, ``passages``: near-duplicate documents, lines and passages;
* ``neighbours``, ``top_scores``: nearest vectors and highest inner products;
* ``licences``: find and name licence notices;            * ``spellings``: more frequent spellings of rare words;
* ``phrases``: word sequences that belong together;       * ``fingerprints``: short fingerprints of whole texts.

``arrays`` (numpy kernels run inside tasks), ``quotient_filter`` (exact counters of word sequences), ``tables`` and
``links`` hold what they share.
"""
