"""Record linkage: use field-level comparisons to identify records that refer to the same person."""
