"""DataFrame operators: cleaning, versions, profiling, sampling, evaluation and feed files."""
