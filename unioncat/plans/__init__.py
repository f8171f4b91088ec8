"""Jobs: each reads the catalogue tables under a root folder and runs operators.

Every job takes ``(spark, root)`` -- ``root`` holds one Parquet file or folder
per table -- plus keyword parameters, and returns a DataFrame.
"""
