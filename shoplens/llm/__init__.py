"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages):

- ``simhash``          near-duplicate groups by fingerprint bit distance
- ``language``         language of a text by compression
- ``personal_data``    e-mail, IP, card and phone spans, rules plus a tagger
- ``sharding``         balanced shards with the fewest bytes moved
- ``secrets``          credentials in texts, false positives removed by a forest
- ``url_rules``        allow and block rules for URLs
- ``decontamination``  benchmark passages inside documents
- ``order_minhash``    fingerprints whose likeness follows edit distance
- ``packing``          token sequences for training, without padding
- ``licenses``         licence statements in texts
- ``fill_in_middle``   texts whose middle part is moved to the end
- ``nearest``          approximate nearest neighbours of vectors
- ``hard_negatives``   rows of another label that score nearly as high as true partners

``queries`` applies each operator to the tables of a folder.
"""
