"""Readers and writers: CDM tables, study files (definitions, codebooks), fixed-width
census records, shapefiles, CSV stage outputs and the partitioned cohort table."""
