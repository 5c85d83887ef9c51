"""Built-in reports over an archive folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Intermediate outputs are written to a new path under ``spark.checkpoint.dir``. To control the
output paths, call the jobs in ``quillprint.plans`` and ``quillprint.streaming`` directly.
"""
