"""Jobs over a data folder: load the stored tables, compose operators, write outputs."""
