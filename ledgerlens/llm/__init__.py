"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface; ``jobs`` has the jobs of
the form ``job(spark, data_dir)`` that apply them to the tables ``documents``,
``embeddings``, ``pages``, ``labels`` and ``benchmark``.

* ``vector_search``  - exact top-k search with multi-resolution segment statistics
* ``quality``        - document quality from random-indexing word vectors and a small network
* ``bpe``            - byte-pair encoding by backtracking, and decoding
* ``near_vectors``   - near-duplicate vectors from a forest of random-projection trees
* ``sharding``       - shards balanced in bytes, tokens and rows by vector bin packing
* ``near_documents`` - near-duplicate documents from a chosen-path similarity join
* ``warc``           - WARC writer and a reader that recovers from damage
* ``mixing``         - mixing sources to target weights with hash-threshold histograms
* ``token_files``    - token ids in Arrow files of equal-length sequences
* ``url_rules``      - allow and block rules for URLs with a bit-parallel automaton
* ``lexical_search`` - best documents for short items, with equal bags of terms scored once
* ``periodic_runs``  - stretches of text that repeat one sequence of words, and texts without them
* ``bpe_tree``       - byte-pair encoding by joining halves, for rank files
"""
