"""sondekit: atmospheric sounding analytics on Spark.

Operators are DataFrame-to-DataFrame functions that compose with
``DataFrame.transform``.  They read landed tables (model samples, observed
and station-forecast files, user uploads, service catalogs, responses,
grids and tiles) and derive profiles, heights, inversions, mixing height,
ventilation, parcel ascent and wind products for any number of sites,
models and times in one job.
"""

__version__ = "0.1.0"
