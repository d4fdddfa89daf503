"""DataFrame operators: scene selection, raster alignment, compositing, grids, catalogue."""
