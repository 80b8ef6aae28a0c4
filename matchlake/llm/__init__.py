"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:

- ``extraction``: main text of web pages;
- ``language``: language identification;
- ``quality``: document quality from labelled lines;
- ``toxicity``: toxicity scores;
- ``neighbours``: groups of near-duplicate documents;
- ``spans``: removal of passages that repeat across documents;
- ``fingerprints``: weighted fingerprints of texts;
- ``mixing``: mixing sources to target weights;
- ``packing``: packing documents into training windows;
- ``search``: exact nearest vectors.

``jobs`` applies them to the tables of a folder.
"""
