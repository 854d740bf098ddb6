"""Jobs over a data folder: batch jobs (batch), streaming jobs (streams),
the lazily built stages of one folder (pipeline), where stored tables
live (workspace) and the reference SQL that states fixed results
(reference_sql)."""
