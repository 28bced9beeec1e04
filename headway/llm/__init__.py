"""Operators that turn raw text collections into language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames:

* ``packing``      tokenise documents and pack them into fixed-length sequences
* ``neardup``      SimHash fingerprints and groups of near copies
* ``quality``      weak supervision: voting rules, accuracies learned from agreement
* ``html``         main text of web pages by line-block distribution
* ``neighbours``   nearest neighbours by vantage-point trees
* ``chat``         heterogeneous conversation records to one chat template
* ``personal``     personal data: patterns, checksums and context
* ``perplexity``   modified Kneser-Ney language model and per-language thresholds
* ``language``     language identification by a linear-chain random field
* ``mixing``       raking token weights to target shares and sampling by them

``jobs`` applies each of them to a folder of Parquet tables.
"""
