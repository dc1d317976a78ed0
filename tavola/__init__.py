"""tavola: a Spark warehouse for multi-location restaurant data.

Raw all-text exports are cleaned into typed current tables, shaped into a
star schema, reported on, and checked for quality, all as DataFrame plans.
"""
