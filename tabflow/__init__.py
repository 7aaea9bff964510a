"""tabflow: profiling, cleaning, learning and stream scoring of tabular records on Spark.

Operators take and return DataFrames (``tabflow.operators``), column expressions live
in ``tabflow.functions``, readers in ``tabflow.sources``, whole jobs over the stored
tables in ``tabflow.plans``, Structured Streaming jobs in ``tabflow.streaming`` and
MLlib models in ``tabflow.ml``. ``tabflow.students`` is the preset for student records.
"""
