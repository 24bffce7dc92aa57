"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its job over the tables: toxicity scores,
exact, near and substring deduplication, vector deduplication, secret scans,
URL lists, subword encoding, packing and chat rendering. The rest of the
library does not depend on this package.
"""
