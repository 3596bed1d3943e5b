"""Jobs: each reads the landed tables in a data folder and returns a DataFrame.

Every job has the signature (spark, data_dir, **params). Jobs that store
tables or reports write them under a fresh folder in the session's shared
checkpoint location and return what they read back.
"""
