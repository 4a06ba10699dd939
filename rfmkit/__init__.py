"""rfmkit: retail customer segmentation on Spark.

Invoice lines are audited and cleaned, turned into per-customer recency,
frequency, monetary and behaviour features, scaled into vectors and grouped
with Gaussian mixtures whose size is chosen by silhouette score.  Every step
is a DataFrame operator built on Spark SQL and MLlib, so the same code runs
on a laptop and on a cluster.

Layout:

* ``rfmkit.functions``  column expressions (dates, text, money, display text)
* ``rfmkit.sources``    readers and writers (raw lines, CSV exports, cleaned
                        data set, segment exports)
* ``rfmkit.operators``  DataFrame -> DataFrame operators (cleaning, features,
                        vectors, mixtures, reports, approximate aggregates)
* ``rfmkit.plans``      whole jobs that read a data folder and return results
* ``rfmkit.streaming``  Structured Streaming jobs over the line feed
"""

__version__ = "0.1.0"
