"""Text corpus preparation for language model training.

Covers filtering and scoring (:mod:`toxicity`, :mod:`quality`, :mod:`language_model`), near-duplicate detection
(:mod:`jaccard`, :mod:`fingerprints`), retrieval (:mod:`neighbours`, :mod:`lexical`, :mod:`negatives`), training set
construction (:mod:`mixing`, :mod:`packing`, :mod:`quotations`) and storage (:mod:`token_files`, :mod:`warc`).
:mod:`queries` applies each of these to the tables in an input directory.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import scorewright

# Pickle this library by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(scorewright)
