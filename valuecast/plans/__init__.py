"""The jobs: one function of (spark, folder of input tables) per job."""
