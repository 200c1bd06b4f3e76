"""Runtime utilities shared by all layers: paths, scratch space, local DataFrames and parallel job submission."""
