"""verdant: monthly cloud-free Sentinel-2 composites as Spark DataFrame jobs.

Scenes, raster blocks, output tiles and catalogue records are DataFrames. Operators are
plain ``DataFrame -> DataFrame`` functions whose defaults are the processing constants
of the compositing pipeline; ``verdant.jobs`` wires them to the stored tables.
"""

__version__ = "0.1.0"
