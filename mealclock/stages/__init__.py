"""``pyspark.ml`` stages for building the pipeline from raw orders to predictions.

Each can be fitted and applied on its own, tuned through its params, combined with other stages in
a ``Pipeline``, and saved and loaded like a built-in stage. Rows must have a unique ``order_id``.
"""
