"""Preparing text for language-model training: one module per job, all on Spark DataFrames.

Nothing else in the library imports this package. Models are captured in
broadcasts of a fixed size, texts are read whole, and intermediate tables go to
the session's checkpoint folder.
"""
