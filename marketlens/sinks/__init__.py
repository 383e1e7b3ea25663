"""Writers for reports, extracts, snapshots and catalogs."""
