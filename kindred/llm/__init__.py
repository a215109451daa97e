"""Preparation of text corpora and embeddings for training language models.

Every module holds one operator that takes and returns DataFrames:

* ``packing``          -- pack documents into fixed-length token sequences
* ``line_dedup``       -- drop lines that a site repeats on too many of its pages
* ``token_counts``     -- tokens per document under a unigram vocabulary
* ``near_duplicates``  -- groups of documents with nearly the same text
* ``bit_sliced_search`` -- exact top-k by integer inner product
* ``language_id``      -- language of every document, by a recurrent byte model
* ``quality``          -- text quality of every document, by a convolutional byte model
* ``mixing``           -- sample sources to target weights
* ``language_model``   -- n-gram log-probability of every document
* ``graph_search``     -- approximate nearest neighbours by small-world graphs
* ``pivot_clustering`` -- centroids of vectors, by exact integer distances
* ``source_divergence`` -- how the word use of sources differs
* ``passages``         -- remove passages that stand more than once

``queries`` applies each of them to the tables of a folder.
"""
