"""Utilities for scalable query plans: size-checked broadcasts, salted joins and durable lineage truncation."""
