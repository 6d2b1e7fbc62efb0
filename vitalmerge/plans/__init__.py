"""The hospital-quality jobs. Functions named like a published table take
``(spark, data_dir)`` and return that table as a DataFrame; the others take DataFrames."""
