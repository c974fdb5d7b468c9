"""Preparation of text corpora for language-model training.

Every operator takes a table with ``doc_id`` and ``text`` (other columns are
ignored, whatever their names) and treats a null text as an empty one:

* ``quality_outliers``  word statistics, fixed rules and robust outlier tests
* ``near_duplicates``   groups of documents that share most of their shingles
* ``decontamination``   documents that hold copies of benchmark items
* ``secrets``           credentials, with a forest that drops false alarms
* ``personal_data``     e-mail and IP addresses, card and phone numbers
* ``licenses``          licence statements, recognised sentence by sentence
* ``languages``         language of a text
* ``url_rules``         allow and block rules for web addresses
* ``bpe``               token ids by way of a table of distinct words
* ``token_files``       token ids in searchable, compressed files
* ``curve_shards``      shards along a Hilbert curve through metadata columns
* ``source_divergence`` wording of each source against its language
* ``hard_negatives``    vectors of other classes that come close to an anchor

``queries`` applies each of them to a folder of tables.
"""
