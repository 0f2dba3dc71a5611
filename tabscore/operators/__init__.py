"""DataFrame transformations. None of them reads or writes a job's input or output files."""
