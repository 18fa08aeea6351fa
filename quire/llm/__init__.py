"""Preparation of text corpora for language-model training.

Each module is one operator with a plain DataFrame interface, followed by the query that
applies it to the corpus tables (``documents``, ``pages``, ``benchmark``, ``labels``):

* ``divergence``      - quality rules on character-class and common-word histograms
* ``token_index``     - binary token-id shards with a minimal perfect hash index
* ``resampling``      - importance resampling of documents towards labelled good text
* ``licenses``        - license detection by ordered signature rules
* ``url_rules``       - allow/block rules on hosts and paths by a sorted sweep
* ``warc``            - WARC writer and data source
* ``packing``         - best-fit packing of documents into fixed-length sequences
* ``toxicity``        - character n-gram classifier with naive Bayes feature scaling
* ``simhash``         - near duplicates by SimHash and BK-trees
* ``repeats``         - long passages that occur again, found by recompression and removed
* ``negatives``       - hard negatives of embeddings by the threshold algorithm
* ``whitening``       - whitened components of embeddings
* ``decontamination`` - benchmark passages found with suffix arrays
"""
