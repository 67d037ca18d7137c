"""Preparation of text corpora for training language models.

Each module holds one operator over a documents-like DataFrame and a thin
job that applies it to a table folder:

* ``search``      exact top-k inner-product search
* ``packing``     best-fit packing of token pieces into sequences
* ``simhash``     near-duplicate groups by SimHash fingerprints
* ``lines``       removal of lines that many documents share
* ``suffixes``    removal of long byte strings that occur more than once
* ``chat``        chat logs folded into messages and rendered for training
* ``licenses``    license wordings found by conditional compression
* ``bpe``         byte-level BPE encoding and decoding
* ``exact``       groups of equal documents
* ``quality``     text quality scored by compression
"""
