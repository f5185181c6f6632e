"""The warehouse's batch jobs and reports, organized by domain.

Each module defines DataFrame transformations, followed by the entry points that read a directory
of tables and apply them. An entry point takes ``(spark, input_dir)``; one that writes tables also
takes ``output_dir``.
"""
