"""Learn edge type weights from known true ranks.

All metrics used during fitting are computed by ranking the full graph on Spark. Only weight vectors and a few
aggregates per candidate are processed in Python on the driver.
"""
