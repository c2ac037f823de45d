"""chartlake: music-popularity analytics on PySpark.

Landed chart CSV lines, catalog API responses and forum threads become typed
tables, reporting marts and analyses, all expressed with the DataFrame API so
that Catalyst plans them and the work scales with the cluster.
"""

__version__ = "0.1.0"
