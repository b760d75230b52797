"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the named tables in
``data_dir`` and returns its result as a DataFrame; jobs that publish a table
write it under the session's storage root first (see ``stockpulse.session``)."""
