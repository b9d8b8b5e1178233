"""Column-level helpers: date windows, fixed-width fields, colour ramps,
size-checked broadcasts and global ranking without a single-partition window."""
