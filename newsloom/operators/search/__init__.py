"""Top-k similarity search over a whole catalogue without a cross join.

All searches follow the same pattern. Items are indexed into *cells*, and each query probes only the cells that
can contain a good match. A cell is a text bucket, a region around a centroid, an entity or a band of vector norms.
:mod:`.tiles` scores the cells in tiles of bounded size and emits only the top hits per query.
Exact searches run a cheap first pass to get a score lower bound (``floor``) that prunes cells in the second pass.
Approximate searches calibrate the number of cells to probe on a sample.
"""
