"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface and, below
it, a ready-made query ``(spark, tables_dir) -> DataFrame`` over the tables
``documents``, ``labels``, ``embeddings`` or ``pages``:

========== =============================================================
warc       metadata and plain-text records derived from web responses
wavelet    token ids stored as one wavelet matrix per shard
repeats    removal of byte passages that repeat across documents
quality    nearest-neighbour quality scores in a latent-semantic space
language   language identification by hyperdimensional n-gram profiles
minhash    near-duplicate groups by b-bit MinHash
packing    harmonic packing of token sequences
mixing     mixing of sources to target weights by a low-discrepancy schedule
vafile     exact top-k inner-product search by vector approximation
naming     exact duplicates by deterministic block naming
urls       rules and a block list for URLs, behind a blocked Bloom filter
negatives  hard negatives from exact inner products by lookup tables
whitening  whitening of vectors by their principal components
========== =============================================================
"""
