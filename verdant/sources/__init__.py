"""Readers of the stored tables: catalogue, datastrip documents, raster blocks, ledger, features."""
