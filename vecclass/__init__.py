"""Distance-based classification of labelled numeric vectors on Spark.

The package offers exact k-nearest-neighbour search and voting, nearest-centroid
classification, feature statistics and normalisation, a reader for labelled
text files, a prediction writer and accuracy scoring, all as DataFrame-to-DataFrame
operators that run on the cluster and break ties deterministically.

Layout:

* ``functions`` - column expressions over ``array<double>`` vectors and text lines.
* ``sources`` - typed point tables, labelled text lines, line numbering, sinks.
* ``operators`` - validation, feature transforms, centroids, neighbours, scoring.
* ``plans`` - fitted models, end-to-end jobs and table-level entry points.
* ``streaming`` - Structured Streaming jobs over arriving points.
"""

__version__ = "0.1.0"
