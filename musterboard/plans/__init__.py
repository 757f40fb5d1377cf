"""Jobs: each reads the calendar tables of a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
so it can be scheduled as is. Jobs that change a table write the new version
to the shared work folder (see ``musterboard.session.work_root``) and return it.
"""
