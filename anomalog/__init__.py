"""anomalog: unsupervised anomaly detection for application logs on Spark.

Log rows are normalised into text, embedded by a pluggable encoder, passed
through a small dense autoencoder, and flagged when their reconstruction error
is above a percentile threshold calibrated on training rows. Every step is a
DataFrame, Arrow-batched or Structured Streaming operation that runs on the
executors; only model weights and a handful of numbers reach the driver.
"""

__version__ = "0.1.0"
