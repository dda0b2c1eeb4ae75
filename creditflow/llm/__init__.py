"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, embeddings or
conversations, and most have a report function ``(spark, tables_dir) -> DataFrame``
that applies it to a whole stored table:

* ``token_files``: token ids as Arrow files of equal-length sequences
* ``suffix_tree``: language-model scores from a probabilistic suffix tree
* ``cotraining``: a quality classifier from two views of a document
* ``jaccard_join``: near-duplicate texts by n-gram Jaccard similarity
* ``host_rules``: quality rules with verdicts per host
* ``pieces``: SentencePiece encoding and decoding
* ``toxicity``: toxicity by compression distance
* ``shards``: balanced shards of contiguous rows
* ``mixing``: document rates that meet target weights per domain
* ``vector_links``: near-duplicate embeddings
* ``chat_format``: conversations as training texts with turn spans and a loss mask
* ``filter_audit``: what each quality filter removes, in every order of filters
* ``conversation_trie``: shared beginnings of conversations
"""
