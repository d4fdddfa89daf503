"""End-to-end plans: zone composites, tile composites, storage, grid building, backfill."""
