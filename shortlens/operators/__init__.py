"""DataFrame-to-DataFrame operators of the collect, score, clean and model
stages.  Each takes and returns DataFrames and chains with ``df.transform``."""
