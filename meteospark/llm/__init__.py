"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrame to DataFrame:

* ``chat`` rebuilds conversations from event logs and renders them;
* ``language`` names a document's language from n-gram rank profiles;
* ``quality`` scores documents with gradient-boosted trees;
* ``mixing`` repeats or thins sources to reach target weights;
* ``scoring`` gives texts a probability by logistic context mixing;
* ``bpe`` encodes and decodes byte-level BPE token ids;
* ``exact_dedup`` and ``near_dedup`` find equal and nearly equal texts;
* ``vector_search`` finds each query's best vectors by inner product;
* ``token_files`` writes and reads bit-packed token files;
* ``decontamination`` finds passages of benchmark items in documents;
* ``manifest`` gives a dataset one root digest and each record a proof;
* ``whitening`` projects vectors on their strongest components.

``queries`` applies them to a folder of tables.
"""
