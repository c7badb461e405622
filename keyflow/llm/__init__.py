"""Preparation of text corpora for language-model training.

Each module is one operator on a DataFrame of documents (an id and a text
column) or of conversations: quality rules, exact and near-duplicate removal,
personal-data detection, a quality classifier, byte-level BPE, chat tool-call
linking, token counting, sequence packing and sharding. ``queries`` applies
them to the tables of a data folder.

Common rules: a null text counts as empty; only the named id and text columns
are read, so other columns may have any name; an empty table gives an empty
result.
"""
