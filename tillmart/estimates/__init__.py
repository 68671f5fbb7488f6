"""Sketches and fitted models over the sales lines.

Iterative fits run one Spark aggregation per iteration and collect only the model parameters to the driver.
"""
