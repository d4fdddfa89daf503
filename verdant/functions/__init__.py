"""Column expressions: radiometry, spectral indices, projections, geometry, colours, names."""
