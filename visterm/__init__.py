"""Visual-word analytics on Spark.

Turns image collections into tables of local descriptors, learns visual-word
codebooks with k-means, keeps a queryable history of every k-means iteration,
ranks the visual words a query image falls into, and reports cluster size,
convergence, label purity and principal-component projections.

Layout:

* ``sources``   -- readers and writers (image files, archives, snapshots, CSV, JSON, text)
* ``functions`` -- column expressions (vector validity, distances, names)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of tables
* ``streaming`` -- continuous versions of ingest, search and label jobs
"""

__version__ = "0.1.0"
