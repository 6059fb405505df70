"""sketchframe: probabilistic sketches per key on Spark DataFrames and streams."""
