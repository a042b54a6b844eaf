"""Jobs over the feed tables: each takes ``(spark, tables_dir)`` and returns a
DataFrame. Jobs that must write (state tables, exports, models) write under
the session's shared work folder (see :mod:`aerostat.plans.workspace`)."""
