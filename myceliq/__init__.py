"""myceliq: Spark DataFrame jobs for the data side of object detection with active learning.

The package ingests and audits annotations, prepares training sets, suppresses and counts
detections, measures accuracy, ingests user corrections, tracks training runs and their
emissions, and decides for all tenants at once which detectors are ready to retrain.

Layout:
  sources/    typed table readers and text-format parsers (label files, listings)
  functions/  column expressions shared by operators (box geometry, JSON, paths)
  operators/  DataFrame-in, DataFrame-out operators grouped by domain
  plans/      end-to-end jobs that read a folder of tables and compose operators
  streaming/  Structured Streaming versions of the continuous jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
