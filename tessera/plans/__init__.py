"""Jobs: functions of ``(spark, tables_dir)`` returning each report, each beside a plain-SQL
statement of its result, plus the jobs that read files or databases and write results."""
