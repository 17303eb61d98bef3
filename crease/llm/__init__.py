"""Preparing text corpora for training language models.

Each module holds one operator: a function over DataFrames that keeps its own
general interface, and a job ``name(spark, data_dir)`` that applies it to the
corpus tables of a data folder.

| Module | Operator |
| --- | --- |
| ``quality_rules`` | Rule-based filtering with thresholds that follow each language and source |
| ``quality_model`` | Text quality scores learned from trusted examples and unlabelled text |
| ``toxicity`` | Expected severity of toxic language |
| ``near_duplicates`` | Groups of near-identical documents |
| ``decontamination`` | Benchmark questions that leaked into documents, also with changed values |
| ``sharding`` | Shards that each hold the corpus mixture |
| ``byte_bpe`` | Byte-level BPE encoding and decoding |
| ``word_bpe`` | Encoding and decoding by BPE with word ends |
| ``token_files`` | Token sequences in Arrow files for training loaders |
| ``chat_examples`` | One training example for every assistant reply |
| ``conversation_repair`` | Least-cost repair of the turns of conversations |
| ``hard_negatives`` | Hard negatives of labelled embeddings |
| ``page_text`` | Main text of web pages |
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors travel with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
