"""The composed jobs. Each ``job(spark, base_dir)`` reads the fleet tables under
``base_dir`` and returns its result as a DataFrame (nothing is collected).
Parameterised forms (``..._at``) take explicit moments and limits.
"""
