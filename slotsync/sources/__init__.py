"""Where data comes from and goes to: Parquet tables, workbook files and the
dated snapshot store of published schedules."""
