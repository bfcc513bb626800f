"""affinity: ratings, co-rating graphs, recommenders, word counts and feature
exploration as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or writes them to paths it
is given), so the work is planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
