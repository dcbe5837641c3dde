"""Student-housing occupancy analytics on Spark.

The package turns four raw snapshots (buildings, rooms, students and room
assignments) into staged views, two stored intermediate tables and four
reporting marts, runs the project's data-quality checks over them and
publishes a refresh only when every check passes.  Everything is expressed
with DataFrame operations so that Catalyst plans it and the work spreads over
the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
