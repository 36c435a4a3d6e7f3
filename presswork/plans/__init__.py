"""End-to-end jobs.

Each public function takes ``(spark, source_dir)``, where ``source_dir`` is a raw zone
holding one Parquet folder per extract (``<source_dir>/<extract>.parquet``), plus
keyword parameters with the production defaults. Jobs that publish tables write them
under the shared work folder (see ``presswork.session.work_root``) and register them
in the session catalog.
"""
