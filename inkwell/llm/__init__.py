"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames:

* ``warc``            metadata and plain-text records derived from WARC responses
* ``language``        language identification with n-gram language bitmasks
* ``passages``        near-duplicate passages found through compact windows
* ``mixing``          mixing sources to target weights by systematic sampling
* ``licenses``        license texts located by patience alignment
* ``vectors``         near-duplicate embeddings through p-stable hashing
* ``decontamination`` benchmark passages found with spaced seeds
* ``repeats``         exact repeated byte strings removed by a suffix sort
* ``credentials``     secrets found by patterns and randomness tests
* ``near_duplicates`` near-duplicate documents through MinHash
* ``manifest``        Merkle digests of a dataset with a proof for every row
* ``periodic``        runs of words that repeat with a fixed period
* ``toxicity``        toxicity scores from a weighted grammar of clauses

``queries`` applies them to a folder of tables; ``text``, ``groups`` and
``graph`` are what they share.
"""
