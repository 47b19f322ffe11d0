"""Operators that turn crawled pages and documents into training data for language models.

| Module               | Purpose                                                     |
| -------------------- | ----------------------------------------------------------- |
| `html_extraction`    | infers each host's page template and extracts the articles  |
| `language_id`        | identifies a text's language from words and their n-grams   |
| `quality`            | drops texts that are repetitive or atypical of the language |
| `simhash_dedup`      | groups documents whose fingerprints differ in a few bits    |
| `embedding_dedup`    | groups embeddings by cosine similarity                      |
| `substring_dedup`    | removes passages that occur in an earlier document          |
| `suffix_array_dedup` | removes every long byte string that occurs more than once   |
| `token_counts`       | counts tokens under a unigram model                         |
| `mixing`             | interleaves sources in given proportions                    |
| `packing`            | packs tokenized documents into fixed-length sequences       |

``jobs`` applies each operator to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
