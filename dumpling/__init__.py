"""dumpling: Spark jobs for wiki dumps, taxonomy link graphs, access logs and text corpora.

The library is a set of ``DataFrame -> DataFrame`` operators built from Spark's
own column expressions, plus job functions that read the input tables, write
their outputs and return the result as a DataFrame.

Packages:

* ``dumpling.sources``   -- line tables, tagged-record reassembly, text parsers and writers
* ``dumpling.functions`` -- reusable column expressions (whitespace folding, trimming, patterns)
* ``dumpling.operators`` -- the operators: counting, joining, ranking, PageRank, search, sketches
* ``dumpling.plans``     -- whole jobs over the input tables, with their side outputs
* ``dumpling.streaming`` -- Structured Streaming versions of the access-log jobs
"""

__version__ = "0.1.0"
