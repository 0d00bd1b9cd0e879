"""Text corpus preprocessing for language model training.

* ``html_text``        main content extraction from web pages, using a suffix array per host
* ``language_id``      language identification using prediction by partial matching (PPM)
* ``quality``          quality scoring using an additive model with pairwise interactions
* ``simhash``          near-duplicate clustering
* ``substring_dedup``  removal of long passages that already appear in an earlier document
* ``decontamination``  benchmark leak detection, even with changed numbers, names and units
* ``fingerprints``     sketches that identify the paragraphs changed between two versions
* ``sentence_pieces``  SentencePiece encoding and decoding
* ``token_files``      token IDs packed into fixed-length sequences in Arrow stream files
* ``chat``             one training example per assistant turn
* ``reports``          these operators applied to the tables in a data directory

Documents are rows with ``doc_id`` and ``text``. Each operator either returns new rows with its own
schema or returns input rows with all their columns, so extra columns never cause name collisions.
Nothing else in the library depends on this package.
"""
